-- The distinct history rows with all nine columns present.
SELECT DISTINCT * FROM transactions WHERE COLUMNS(*) IS NOT NULL AND isfinite(tx_amount)
