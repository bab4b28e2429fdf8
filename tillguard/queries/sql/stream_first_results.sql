SELECT transaction_id, msg_time AS decided_at, fraud_probability, prediction, count(*) OVER payment AS n_results,
    count(DISTINCT fraud_probability) OVER payment > 1 AS conflicting
FROM $readable_results
WINDOW payment AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_time, msg_partition, msg_offset) = 1
