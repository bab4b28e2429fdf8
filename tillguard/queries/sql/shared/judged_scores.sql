-- The distinct archived predictions with a probability and a label, with their UTC date and month.
SELECT DISTINCT *, timezone('UTC', tx_datetime)::DATE AS day, date_trunc('month', day)::DATE AS month
FROM past_scores
WHERE tx_fraud IN (0, 1) AND score BETWEEN 0 AND 1
