WITH models AS $newest_model, inputs AS $scorable_messages
SELECT msg_partition, msg_offset, decoded.transaction_id, fraud_probability,
    (fraud_probability > 0.5)::DOUBLE AS prediction, decoded.reject_reason
FROM $decoded_messages decoded LEFT JOIN $scored_inputs USING (msg_partition, msg_offset)
