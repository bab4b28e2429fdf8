WITH models AS $newest_model,
sent AS (
    SELECT transaction_id, 'message' AS source, tx_datetime, terminal_id, tx_amount, hour
    FROM $scorable_messages
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_time, msg_partition, msg_offset) = 1
),
only_delivered AS (
    SELECT transaction_id, 'delivery' AS source, tx_datetime, terminal_id, tx_amount, hour
    FROM $scorable_deliveries ANTI JOIN sent USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_time, tx_datetime, tx_amount, terminal_id) = 1
),
inputs AS (
    FROM (FROM sent UNION ALL FROM only_delivered)
    ANTI JOIN transactions USING (transaction_id)
    ANTI JOIN $readable_results USING (transaction_id)
    WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, source, tx_datetime, terminal_id, tx_amount, fraud_probability,
    (fraud_probability > 0.5)::DOUBLE AS prediction
FROM $scored_inputs
