WITH names AS (SELECT ['tx_amount', 'terminal_id', 'hour', 'night', 'morning', 'afternoon'] AS features),
scores AS (
    SELECT tx_fraud, unnest((FROM names)) AS feature,
        unnest([tx_amount, terminal_id, hour, (hour // 6 = 0)::INT, (hour // 6 = 1)::INT, (hour // 6 = 2)::INT]) AS score
    FROM $labelled_rows
),
samples AS (SELECT feature AS sample, score, tx_fraud FROM scores)
SELECT feature, coalesce(n_scores, 0) AS n_values, roc_auc
FROM (SELECT unnest(features) AS feature FROM names) LEFT JOIN $sample_aucs ON sample = feature
