SELECT
    run_id,
    month,
    threshold,
    sum(tx_fraud)::BIGINT AS n_fraud,
    count(*) FILTER (missed) AS n_missed,
    round(coalesce(sum(tx_amount) FILTER (missed AND isfinite(tx_amount) AND tx_amount > 0), 0), 2) AS loss,
    loss <= 500000 AS within_limit
FROM (
    SELECT judged.*, threshold, tx_fraud = 1 AND coalesce(score < threshold, true) AS missed
    FROM $judged_scores judged LEFT JOIN $best_points USING (run_id)
)
GROUP BY run_id, month, threshold
