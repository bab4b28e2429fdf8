-- The history's outlier fence; infinite if it has no complete rows.
SELECT coalesce(q3 + 3 * (q3 - q1), 'infinity'::DOUBLE) FROM $quartiles
