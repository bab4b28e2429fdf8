WITH judged AS $judged_scores,
scenarios AS (
    SELECT run_id, tx_fraud_scenario, row_number() OVER (ORDER BY run_id, tx_fraud_scenario) AS sample,
        count(*) FILTER (score > 0.5) AS n_caught
    FROM judged WHERE tx_fraud = 1 GROUP BY run_id, tx_fraud_scenario
),
samples AS (
    SELECT sample, score, tx_fraud FROM scenarios s JOIN judged j USING (run_id)
    WHERE tx_fraud = 0 OR j.tx_fraud_scenario IS NOT DISTINCT FROM s.tx_fraud_scenario
)
SELECT run_id, tx_fraud_scenario, n_fraud, n_caught, n_caught / n_fraud AS recall, roc_auc
FROM scenarios JOIN $sample_aucs USING (sample)
