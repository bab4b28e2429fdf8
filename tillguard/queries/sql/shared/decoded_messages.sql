-- The input topic decoded to the nine columns, with the reason why a message can't be scored.
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM tx_messages)
SELECT
    msg_partition, msg_offset, msg_time,
    integers['transaction_id'] AS transaction_id,
    times['tx_datetime'] AS tx_datetime,
    integers['customer_id'] AS customer_id,
    integers['terminal_id'] AS terminal_id,
    numbers['tx_amount'] AS tx_amount,
    TRY_CAST(integers['tx_time_seconds'] AS INTEGER) AS tx_time_seconds,
    TRY_CAST(integers['tx_time_days'] AS INTEGER) AS tx_time_days,
    TRY_CAST(integers['tx_fraud'] AS INTEGER) AS tx_fraud,
    TRY_CAST(integers['tx_fraud_scenario'] AS INTEGER) AS tx_fraud_scenario,
    CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN tx_datetime IS NULL THEN 'tx_datetime'
        WHEN terminal_id IS NULL THEN 'terminal_id'
        WHEN tx_amount IS NULL THEN 'tx_amount'
    END AS reject_reason
FROM $json_fields
