WITH results AS $readable_results,
judged AS (
    SELECT timezone('UTC', msg_time)::DATE AS msg_date, tx_fraud, (
        SELECT bool_or(prediction = 1) FROM results
        WHERE results.transaction_id = messages.transaction_id
            AND epoch_us(results.msg_time) - epoch_us(messages.msg_time) BETWEEN -10000000 AND 600000000
    ) AS flagged
    FROM $scorable_messages messages
    WHERE transaction_id IS NOT NULL AND tx_fraud IN (0, 1)
)
SELECT
    msg_date,
    count(*) FILTER (flagged IS NULL) AS n_unanswered,
    count(*) FILTER (flagged AND tx_fraud = 1) AS tp,
    count(*) FILTER (flagged AND tx_fraud = 0) AS fp,
    count(*) FILTER (NOT flagged AND tx_fraud = 1) AS fn,
    count(*) FILTER (NOT flagged AND tx_fraud = 0) AS tn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall
FROM judged
GROUP BY msg_date
