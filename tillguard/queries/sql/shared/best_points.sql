-- The curve point with the most frauds at a precision of 0.95, for the models that have one.
SELECT * FROM $curve_points
WHERE tp >= 19 * fp
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tp DESC, threshold DESC) = 1
