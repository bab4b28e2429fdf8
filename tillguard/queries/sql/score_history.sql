WITH models AS $newest_model, inputs AS $scorable_rows
SELECT transaction_id, tx_datetime, terminal_id, tx_amount, tx_fraud, fraud_probability,
    (fraud_probability > 0.5)::DOUBLE AS prediction
FROM $scored_inputs
