WITH judged AS $judged_scores,
past AS (
    SELECT months.run_id, months.month, score,
        sum(tx_fraud) OVER downwards AS tp, sum(1 - tx_fraud) OVER downwards AS fp
    FROM (SELECT DISTINCT run_id, month FROM judged) months
    JOIN judged ON judged.run_id = months.run_id AND judged.month < months.month
    WINDOW downwards AS (PARTITION BY months.run_id, months.month ORDER BY score DESC)
),
thresholds AS (
    SELECT run_id, month, first(score ORDER BY tp DESC, score DESC) FILTER (tp >= 19 * fp) AS threshold
    FROM past GROUP BY ALL
)
SELECT
    run_id,
    month,
    threshold,
    count(*) FILTER (score >= threshold AND tx_fraud = 1) AS tp,
    count(*) FILTER (score >= threshold AND tx_fraud = 0) AS fp,
    count(*) FILTER (tx_fraud = 1) - tp AS fn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall
FROM judged JOIN thresholds USING (run_id, month)
GROUP BY run_id, month, threshold
