-- Every score is tried as the threshold, and so is 2, which flags nothing.
WITH judged AS (
    SELECT *, if(tx_fraud = 1 AND isfinite(tx_amount) AND tx_amount > 0, tx_amount, 0) AS stake FROM $judged_scores
),
losses AS (
    SELECT run_id, score,
        round(coalesce(sum(stake) FILTER (candidates.month = months.month) OVER (
            PARTITION BY run_id, months.month ORDER BY score
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ), 0), 2) AS loss
    FROM (FROM judged UNION ALL BY NAME SELECT DISTINCT run_id, 2 AS score FROM judged) candidates
    JOIN (SELECT DISTINCT run_id, month FROM judged) months USING (run_id)
),
chosen AS (
    SELECT run_id, max(score) AS cut, arg_max(worst, score) AS worst_month_loss
    FROM (SELECT run_id, score, max(loss) AS worst FROM losses GROUP BY ALL HAVING worst <= 500000)
    GROUP BY run_id
)
SELECT
    run_id,
    nullif(cut, 2) AS threshold,
    coalesce(avg((score >= cut)::INT) FILTER (tx_fraud = 1), 0) AS recall_bound,
    avg(tx_fraud) FILTER (score >= cut) AS precision,
    worst_month_loss
FROM judged JOIN chosen USING (run_id)
GROUP BY ALL
