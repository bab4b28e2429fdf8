WITH models AS (FROM saved_models),
inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM $labelled_rows),
flags AS (SELECT *, fraud_probability > 0.5 AS flagged FROM $scored_inputs)
SELECT
    older.model_path AS old_model_path,
    older.tx_fraud,
    CASE
        WHEN older.flagged AND newest.flagged THEN 'both'
        WHEN newest.flagged THEN 'new_only'
        WHEN older.flagged THEN 'old_only'
        ELSE 'neither'
    END AS change,
    count(*) AS n_rows,
    sum(greatest(older.tx_amount, 0)) AS amount
FROM flags older JOIN flags newest USING (row_no)
WHERE newest.model_path = (SELECT model_path FROM $newest_model) AND older.model_path <> newest.model_path
GROUP BY ALL
