WITH examples AS (SELECT hour // 6 AS bucket, hour, tx_fraud FROM $labelled_rows)
SELECT
    coalesce(bucket, -1) AS time_of_day,
    coalesce(examples.hour, -1) AS hour,
    count(*) AS n_rows,
    sum(tx_fraud)::BIGINT AS n_fraud,
    avg(tx_fraud) AS fraud_rate,
    fraud_rate / nullif((SELECT avg(tx_fraud) FROM examples), 0) AS lift
FROM examples
GROUP BY ROLLUP (bucket, examples.hour)
HAVING count(*) > 0
