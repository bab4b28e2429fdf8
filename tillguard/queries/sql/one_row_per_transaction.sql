WITH identified AS (
    SELECT * REPLACE (if(isfinite(tx_amount), tx_amount, NULL) AS tx_amount)
    FROM transactions
    WHERE transaction_id IS NOT NULL
),
versions AS (SELECT *, count(*) AS copies FROM identified GROUP BY ALL),
rated AS (SELECT *, 9 - list_count([UNPACK(COLUMNS(* EXCLUDE (copies))::VARCHAR)]) AS n_nulls FROM versions)
SELECT
    * EXCLUDE (copies, n_nulls),
    (sum(copies) OVER (PARTITION BY transaction_id))::BIGINT AS n_rows,
    count(*) OVER (PARTITION BY transaction_id) AS n_versions
FROM rated
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY n_nulls, tx_datetime DESC NULLS LAST, tx_fraud DESC NULLS LAST, tx_amount DESC NULLS LAST,
        customer_id DESC NULLS LAST, terminal_id DESC NULLS LAST, tx_time_seconds DESC NULLS LAST,
        tx_time_days DESC NULLS LAST, tx_fraud_scenario DESC NULLS LAST
) = 1
