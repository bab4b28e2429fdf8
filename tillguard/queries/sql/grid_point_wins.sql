WITH grid AS (
    SELECT experiment, max_depth, max_iter, subsampling_rate::DOUBLE AS subsampling_rate
    FROM (SELECT DISTINCT experiment FROM model_runs),
        unnest([5, 10]) depths (max_depth),
        unnest([10, 20, 30]) iterations (max_iter),
        unnest([0.5, 0.7, 1]) rates (subsampling_rate)
),
choices AS (
    SELECT experiment, started_at,
        list_transform(
            [params['maxDepth'], params['maxIter'], params['subsamplingRate']],
            lambda text: if(regexp_full_match(text, '\d+(\.\d+)?'), TRY_CAST(text AS DOUBLE), -1)
        ) AS point,
        CASE WHEN isfinite(val_roc_auc) THEN val_roc_auc WHEN isfinite(roc_auc) THEN roc_auc END AS auc
    FROM model_runs
)
SELECT grid.*, count(started_at) AS n_wins, max(started_at) AS last_win_at, avg(auc) AS mean_val_auc
FROM grid LEFT JOIN choices ON choices.experiment = grid.experiment AND point = [max_depth, max_iter, subsampling_rate]
GROUP BY ALL
