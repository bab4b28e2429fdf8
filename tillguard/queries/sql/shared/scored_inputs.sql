-- Each row of the caller's `inputs` with the fraud probability of each of its `models`.
SELECT inputs.*, model_path, 1 / (1 + exp(-2 * margin)) AS fraud_probability
FROM inputs
JOIN (
    SELECT model_path, tx_amount, terminal_id, hour, sum(value ORDER BY tree_no) AS margin FROM $leaves GROUP BY ALL
) USING (tx_amount, terminal_id, hour)
