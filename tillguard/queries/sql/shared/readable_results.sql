-- The result messages with an id, two probabilities and a prediction.
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM result_messages),
results AS (
    SELECT msg_partition, msg_offset, msg_time, integers['transaction_id'] AS transaction_id,
        numbers['prediction'] AS prediction, json_extract(fields['probability'], '$.values') AS pair
    FROM $json_fields
)
SELECT * EXCLUDE (pair), json_extract(pair, 1)::DOUBLE AS fraud_probability
FROM results
WHERE transaction_id IS NOT NULL AND prediction IS NOT NULL AND json_array_length(pair) = 2
    AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(pair, '$[*]'))
