SELECT
    run_id,
    least(floor(score * 10), 9)::INTEGER AS bin,
    count(*) AS n_rows,
    sum(tx_fraud)::BIGINT AS n_fraud,
    avg(score) AS mean_score,
    avg(tx_fraud) AS fraud_rate,
    avg((score - tx_fraud) ^ 2) AS brier
FROM $judged_scores
GROUP BY ALL
