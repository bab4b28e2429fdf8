-- Per model and distinct score as the threshold: the flagged frauds and good rows, and the model's totals.
SELECT DISTINCT
    run_id,
    score AS threshold,
    (sum(tx_fraud) OVER downwards)::BIGINT AS tp,
    (sum(1 - tx_fraud) OVER downwards)::BIGINT AS fp,
    sum(tx_fraud) OVER (PARTITION BY run_id) AS n_fraud,
    sum(1 - tx_fraud) OVER (PARTITION BY run_id) AS n_good
FROM $judged_scores
WINDOW downwards AS (PARTITION BY run_id ORDER BY score DESC)
