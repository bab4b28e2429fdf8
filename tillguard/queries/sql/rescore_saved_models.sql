WITH models AS (FROM saved_models), inputs AS $labelled_rows,
samples AS (SELECT model_path AS sample, round(fraud_probability, 9) AS score, tx_fraud FROM $scored_inputs)
SELECT
    model_path,
    coalesce(n_rows, 0) AS n_rows,
    roc_auc,
    (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_path))::INTEGER AS position,
    (
        SELECT max(test_bootstrap_roc_auc) FROM model_runs
        WHERE model_runs.model_path = models.model_path AND isfinite(test_bootstrap_roc_auc)
    ) AS logged_auc
FROM models LEFT JOIN $sample_aucs ON sample = model_path
