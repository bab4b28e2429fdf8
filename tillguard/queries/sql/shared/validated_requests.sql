-- Each request with its seven required fields, null where they aren't acceptable.
WITH texts AS (SELECT request_id, body AS text FROM api_requests),
lenient AS (
    SELECT *,
        map_from_entries(list_transform(map_keys(fields), lambda name: (
            name,
            CASE
                WHEN regexp_full_match(fields[name] ->> '$', '[+-]?\d+') THEN TRY_CAST(fields[name] ->> '$' AS BIGINT)
                WHEN numbers[name] = floor(numbers[name]) THEN TRY_CAST(numbers[name] AS BIGINT)
            END
        ))) AS wholes,
        (fields['tx_amount'] ->> '$') AS amount
    FROM $json_fields
)
SELECT
    request_id, is_object, fields,
    wholes['transaction_id'] AS transaction_id,
    times['tx_datetime'] AS tx_datetime,
    wholes['customer_id'] AS customer_id,
    wholes['terminal_id'] AS terminal_id,
    if(
        regexp_full_match(amount, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AND isfinite(TRY_CAST(amount AS DOUBLE)),
        TRY_CAST(amount AS DOUBLE),
        NULL
    ) AS tx_amount,
    TRY_CAST(wholes['tx_time_seconds'] AS INTEGER) AS tx_time_seconds,
    TRY_CAST(wholes['tx_time_days'] AS INTEGER) AS tx_time_days,
    hour(timezone('UTC', tx_datetime)) AS hour,
    CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN transaction_id IS NULL THEN 'transaction_id'
        WHEN tx_datetime IS NULL THEN 'tx_datetime'
        WHEN customer_id IS NULL THEN 'customer_id'
        WHEN terminal_id IS NULL THEN 'terminal_id'
        WHEN tx_amount IS NULL THEN 'tx_amount'
        WHEN tx_time_seconds IS NULL THEN 'tx_time_seconds'
        WHEN tx_time_days IS NULL THEN 'tx_time_days'
    END AS reject_reason
FROM lenient
