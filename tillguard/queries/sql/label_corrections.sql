WITH labels AS (
    SELECT transaction_id, batch_time, max(tx_fraud) AS new_label
    FROM (SELECT * FROM tx_batches UNION ALL BY NAME SELECT * FROM transactions)
    WHERE transaction_id IS NOT NULL AND tx_fraud IN (0, 1)
    GROUP BY ALL
),
steps AS (
    SELECT transaction_id, batch_time, lag(batch_time) OVER in_order AS previous_batch_time,
        lag(new_label) OVER in_order AS old_label, new_label
    FROM labels
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY batch_time NULLS FIRST)
)
SELECT *, (row_number() OVER (PARTITION BY transaction_id ORDER BY batch_time))::INTEGER AS change_no
FROM steps
WHERE old_label <> new_label
