WITH models AS $newest_model, inputs AS $labelled_rows,
margins AS (
    SELECT *, list_reduce(list(value) OVER (PARTITION BY tx_amount, terminal_id, hour ORDER BY tree_no), lambda a, b: a + b)
        AS margin
    FROM $leaves
),
samples AS (
    SELECT tree_no AS sample, margin, round(margin, 9) AS score, tx_fraud
    FROM inputs JOIN margins USING (tx_amount, terminal_id, hour)
)
SELECT sample::INTEGER AS n_trees, avg(ln(1 + exp(-2 * (2 * tx_fraud - 1) * margin))) AS log_loss, roc_auc,
    count(*) FILTER (margin > 0) AS n_flagged
FROM (SELECT generate_subscripts(trees, 1) AS sample FROM models)
LEFT JOIN samples USING (sample)
LEFT JOIN $sample_aucs USING (sample)
GROUP BY ALL
