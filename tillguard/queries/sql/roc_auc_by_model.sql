WITH samples AS (SELECT run_id AS sample, score, tx_fraud FROM $judged_scores),
precisions AS (
    SELECT sample, avg(fraud_share) FILTER (tx_fraud = 1) AS average_precision
    FROM (SELECT *, avg(tx_fraud) OVER (PARTITION BY sample ORDER BY score DESC) AS fraud_share FROM samples)
    GROUP BY sample
)
SELECT sample AS run_id, n_rows, n_fraud, roc_auc, average_precision FROM $sample_aucs JOIN precisions USING (sample)
