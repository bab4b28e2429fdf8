WITH firsts AS (
    SELECT transaction_id, fraud_probability AS score, msg_time AS decided_at
    FROM $readable_results
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_time, msg_partition, msg_offset) = 1
),
known AS (
    FROM (FROM $scorable_rows UNION ALL BY NAME FROM $scorable_deliveries)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY coalesce(tx_fraud IN (0, 1), false) DESC, batch_time DESC NULLS LAST, tx_datetime DESC,
            tx_fraud DESC NULLS LAST, tx_amount DESC, customer_id DESC NULLS LAST, terminal_id DESC,
            tx_fraud_scenario DESC NULLS LAST
    ) = 1
)
SELECT transaction_id, 'live' AS run_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_fraud, tx_fraud_scenario,
    score, decided_at, batch_time
FROM firsts JOIN known USING (transaction_id)
