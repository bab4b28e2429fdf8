WITH models AS $newest_model,
accepted AS (SELECT * FROM $validated_requests WHERE reject_reason IS NULL),
first_delivered AS (
    SELECT * FROM $scorable_deliveries
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_time, tx_datetime, tx_amount, terminal_id) = 1
),
inputs AS (
    SELECT request_id, transaction_id, tx_amount, terminal_id, hour FROM accepted
    UNION ALL
    SELECT NULL, transaction_id, tx_amount, terminal_id, hour FROM first_delivered
),
scored AS $scored_inputs
SELECT
    r.request_id,
    transaction_id,
    r.hour <> d.hour AS hour_differs,
    r.tx_amount <> d.tx_amount AS amount_differs,
    r.terminal_id <> d.terminal_id AS terminal_differs,
    r.fraud_probability AS request_probability,
    d.fraud_probability AS delivered_probability
FROM scored r JOIN scored d USING (transaction_id)
WHERE r.request_id IS NOT NULL AND d.request_id IS NULL AND (hour_differs OR amount_differs OR terminal_differs)
