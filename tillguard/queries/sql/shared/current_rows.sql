SELECT *
FROM (SELECT * FROM tx_batches UNION ALL BY NAME SELECT * FROM transactions)
WHERE COLUMNS(* EXCLUDE (batch_time)) IS NOT NULL
    AND isfinite(tx_amount) AND tx_amount <= $fence AND customer_id <> -9999
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY batch_time DESC NULLS LAST, tx_datetime DESC, tx_fraud DESC, tx_amount DESC, customer_id DESC,
        terminal_id DESC, tx_time_seconds DESC, tx_time_days DESC, tx_fraud_scenario DESC
) = 1
