-- The delivered rows that a model can score, repeats included, with their UTC hour.
SELECT *, hour(timezone('UTC', tx_datetime))::INTEGER AS hour
FROM tx_batches
WHERE tx_datetime IS NOT NULL AND terminal_id IS NOT NULL AND isfinite(tx_amount)
