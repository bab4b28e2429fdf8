SELECT *, current_std / nullif(saved_std, 0) AS ratio
FROM (
    SELECT
        model_path,
        unnest(['tx_amount', 'terminal_id', 'hour', 'night', 'morning', 'afternoon']) AS feature,
        unnest(feature_std) AS saved_std,
        unnest($deviations) AS current_std
    FROM saved_models
)
