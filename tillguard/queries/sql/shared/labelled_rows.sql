-- The distinct scorable history rows with a usable label.
SELECT DISTINCT * FROM $scorable_rows WHERE tx_fraud IN (0, 1)
