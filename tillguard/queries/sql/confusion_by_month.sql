SELECT
    run_id,
    month,
    count(*) FILTER (score > 0.5 AND tx_fraud = 1) AS tp,
    count(*) FILTER (score > 0.5 AND tx_fraud = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND tx_fraud = 1) AS fn,
    count(*) FILTER (score <= 0.5 AND tx_fraud = 0) AS tn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    if(tp + fp > 0, tp >= 19 * fp, NULL) AS precision_met
FROM $judged_scores
GROUP BY run_id, month
