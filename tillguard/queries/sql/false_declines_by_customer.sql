WITH payments AS (
    SELECT *, score > 0.5 AS declined,
        count(*) FILTER (score <= 0.5) OVER (PARTITION BY run_id, customer_id ORDER BY tx_datetime, transaction_id)
            AS stretch
    FROM $judged_scores
    WHERE tx_fraud = 0 AND customer_id <> -9999
)
SELECT
    run_id,
    customer_id,
    count(*) AS n_good,
    count(*) FILTER (declined) AS n_declined,
    coalesce(sum(tx_amount) FILTER (declined AND isfinite(tx_amount) AND tx_amount > 0), 0) AS declined_amount,
    max(tx_datetime) FILTER (declined) AS last_declined_at,
    max(streak) AS longest_streak
FROM (SELECT *, count(*) FILTER (declined) OVER (PARTITION BY run_id, customer_id, stretch) AS streak FROM payments)
GROUP BY ALL
HAVING n_declined > 0
