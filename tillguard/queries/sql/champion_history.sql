WITH ranked AS (SELECT *, test_bootstrap_roc_auc AS auc FROM model_runs WHERE isfinite(test_bootstrap_roc_auc))
SELECT
    run.run_id,
    run.experiment,
    earlier.run_id AS champion_run_id,
    earlier.auc AS champion_auc,
    CASE
        WHEN earlier.run_id IS NULL THEN 'first'
        WHEN run.auc <= earlier.auc THEN 'no_gain'
        WHEN run.p_value < 0.05 THEN 'significant_gain'
        ELSE 'unproven_gain'
    END AS outcome
FROM ranked run
LEFT JOIN ranked earlier ON earlier.experiment = run.experiment AND earlier.started_at < run.started_at
QUALIFY row_number() OVER (PARTITION BY run.run_id ORDER BY earlier.auc DESC, earlier.run_id) = 1
