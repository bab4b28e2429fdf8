WITH models AS (FROM saved_models),
inputs AS (
    SELECT * FROM $scorable_deliveries
    WHERE transaction_id IS NOT NULL AND tx_fraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY batch_time DESC, tx_datetime DESC, tx_fraud DESC, tx_amount DESC, terminal_id DESC
    ) = 1
),
scores AS (
    SELECT *, sum(tx_fraud) OVER downwards AS tp, sum(1 - tx_fraud) OVER downwards AS fp
    FROM (SELECT *, round(fraud_probability, 9) AS score FROM $scored_inputs)
    WINDOW downwards AS (PARTITION BY model_path ORDER BY score DESC)
),
thresholds AS (
    SELECT model_path, first(score ORDER BY tp DESC, score DESC) FILTER (tp >= 19 * fp) AS threshold,
        max(tp) FILTER (tp >= 19 * fp) / sum(tx_fraud) AS share_caught
    FROM scores GROUP BY model_path
),
losses AS (
    SELECT model_path, date_trunc('month', timezone('UTC', tx_datetime)) AS month, round(sum(tx_amount), 2) AS loss
    FROM scores JOIN thresholds USING (model_path)
    WHERE tx_fraud = 1 AND tx_amount > 0 AND coalesce(score < threshold, true)
    GROUP BY ALL
)
SELECT model_path, threshold, coalesce(share_caught, 0) AS recall, coalesce(max(loss), 0) AS worst_month_loss,
    threshold IS NOT NULL AND worst_month_loss <= 500000 AS passes
FROM models LEFT JOIN thresholds USING (model_path) LEFT JOIN losses USING (model_path)
GROUP BY model_path, threshold, share_caught
