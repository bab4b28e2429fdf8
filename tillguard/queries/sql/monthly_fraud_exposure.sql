WITH frauds AS (
    SELECT date_trunc('month', timezone('UTC', tx_datetime))::DATE AS month, tx_amount::VARCHAR::DECIMAL(24, 2) AS amount
    FROM (SELECT DISTINCT * FROM transactions)
    WHERE tx_fraud = 1 AND tx_datetime IS NOT NULL AND isfinite(tx_amount) AND tx_amount > 0
),
left_over AS (
    SELECT *,
        sum(amount) OVER (PARTITION BY month ORDER BY amount ROWS UNBOUNDED PRECEDING) AS with_smaller,
        sum(amount) OVER (PARTITION BY month ORDER BY amount DESC ROWS UNBOUNDED PRECEDING) AS with_larger
    FROM frauds
)
SELECT
    month,
    count(*) AS n_fraud,
    sum(amount)::DOUBLE AS fraud_amount,
    count(*) FILTER (with_smaller > 500000) AS catch_best,
    count(*) FILTER (with_larger > 500000) AS catch_worst,
    catch_best / n_fraud AS recall_best,
    catch_worst / n_fraud AS recall_worst
FROM left_over
GROUP BY month
