WITH models AS $newest_model,
inputs AS (
    SELECT *, date_trunc('month', timezone('UTC', tx_datetime))::DATE AS month
    FROM $scorable_messages
    WHERE transaction_id IS NOT NULL AND tx_fraud = 1 AND tx_amount > 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_time, msg_partition, msg_offset) = 1
),
misses AS (
    SELECT *, round(sum(tx_amount) OVER (PARTITION BY month ORDER BY msg_time), 2) AS so_far
    FROM $scored_inputs
    WHERE fraud_probability <= 0.5
)
SELECT month, count(*) AS n_missed, round(sum(tx_amount), 2) AS loss, min(msg_time) FILTER (so_far > 500000) AS alert_at
FROM misses
GROUP BY month
