SELECT * EXCLUDE (msg_time, reject_reason),
    CASE
        WHEN reject_reason = 'malformed' THEN 'malformed'
        WHEN reject_reason IS NOT NULL THEN 'unscorable'
        WHEN list_count([transaction_id, customer_id, tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario]) = 6
            THEN 'complete'
        ELSE 'partial'
    END AS status
FROM $decoded_messages
