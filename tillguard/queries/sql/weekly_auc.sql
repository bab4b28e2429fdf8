WITH samples AS (
    SELECT {'run_id': run_id, 'week': date_trunc('week', day)::DATE} AS sample, score, tx_fraud FROM $judged_scores
)
SELECT sample.run_id, sample.week, n_rows, n_fraud, roc_auc,
    max(roc_auc) OVER (
        PARTITION BY sample.run_id ORDER BY sample.week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS best_earlier_auc
FROM $sample_aucs
