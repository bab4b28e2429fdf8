WITH best AS (
    SELECT * FROM model_runs
    WHERE isfinite(test_bootstrap_roc_auc)
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY test_bootstrap_roc_auc DESC, run_id) = 1
)
SELECT experiment, n_runs, n_ranked, run_id AS best_run_id, test_bootstrap_roc_auc AS best_auc, model_path,
    EXISTS (FROM saved_models saved WHERE saved.model_path = best.model_path) AS loadable
FROM (
    SELECT experiment, count(*) AS n_runs, count(*) FILTER (isfinite(test_bootstrap_roc_auc)) AS n_ranked
    FROM model_runs GROUP BY experiment
)
LEFT JOIN best USING (experiment)
