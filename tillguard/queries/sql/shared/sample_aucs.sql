-- The Mann-Whitney form of ROC AUC for each `sample` of the caller's `samples`, from the mean ranks of its frauds.
SELECT sample, count(*) AS n_rows, sum(tx_fraud)::BIGINT AS n_fraud, count(DISTINCT score) AS n_scores,
    (sum(mean_rank * tx_fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * (n_rows - n_fraud), 0) AS roc_auc
FROM (
    SELECT *,
        rank() OVER (PARTITION BY sample ORDER BY score) + (count(*) OVER (PARTITION BY sample, score) - 1) / 2
            AS mean_rank
    FROM samples
)
GROUP BY sample
