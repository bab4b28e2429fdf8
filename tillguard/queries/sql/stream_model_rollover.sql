WITH models AS (FROM saved_models ORDER BY saved_at DESC, model_path DESC LIMIT 2), inputs AS $scorable_messages
SELECT msg_partition, msg_offset, transaction_id, model_path, fraud_probability
FROM $scored_inputs
WHERE model_path = if(
    msg_time < TIMESTAMPTZ '2024-07-01 00:00:00Z',
    (SELECT model_path FROM models ORDER BY saved_at, model_path LIMIT 1),
    (SELECT model_path FROM $newest_model)
)
