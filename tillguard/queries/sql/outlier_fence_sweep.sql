WITH fences AS (
    SELECT k, q3 + k * (q3 - q1) AS fence FROM (SELECT *, unnest([1.5, 3, 6, 12, 24])::DOUBLE AS k FROM $quartiles)
)
SELECT
    k,
    fence,
    count(*) FILTER (tx_amount > fence) AS rows_removed,
    count(*) FILTER (tx_amount > fence AND tx_fraud = 1) AS fraud_removed,
    fraud_removed / nullif(count(*) FILTER (tx_fraud = 1), 0) AS fraud_share_removed,
    coalesce(sum(tx_amount) FILTER (tx_fraud = 1 AND tx_amount > greatest(fence, 0)), 0)
        / sum(tx_amount) FILTER (tx_fraud = 1 AND tx_amount > 0) AS fraud_amount_share_removed
FROM fences, $complete_rows
GROUP BY k, fence
