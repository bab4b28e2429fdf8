-- With t = sqrt(df) * tan(x), Student's density is proportional to cos(x)^(df - 1); it is integrated by midpoints.
WITH samples AS (SELECT {'run_id': run_id, 'day': day} AS sample, score, tx_fraud FROM $judged_scores),
runs AS (
    SELECT sample.run_id, count(roc_auc) AS days, avg(roc_auc) AS mean, var_samp(roc_auc) AS variance
    FROM $sample_aucs GROUP BY ALL HAVING days >= 2
),
tests AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.days AS days_a, b.days AS days_b, a.mean AS mean_a, b.mean AS mean_b,
        a.days + b.days - 2 AS df,
        (a.mean - b.mean) / nullif(
            sqrt(((a.days - 1) * a.variance + (b.days - 1) * b.variance) / df * (1 / a.days + 1 / b.days)), 0
        ) AS t,
        atan(abs(t) / sqrt(df)) AS angle
    FROM runs a JOIN runs b ON a.run_id < b.run_id
)
SELECT * EXCLUDE (df, angle),
    abs(round(
        1 - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * angle
            * list_avg(list_transform(range(200000), lambda i: cos(angle * (i + 0.5) / 200000) ^ (df - 1))),
        6
    )) AS p_value
FROM tests
