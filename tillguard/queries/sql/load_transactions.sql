SELECT
    timezone('UTC', tx_datetime)::DATE AS tx_date,
    count(*) AS n_rows,
    count(DISTINCT transaction_id) AS n_ids,
    count(*) FILTER (tx_fraud = 1) AS n_fraud,
    coalesce(sum(tx_amount) FILTER (isfinite(tx_amount)), 0) AS amount
FROM transactions
GROUP BY ALL
