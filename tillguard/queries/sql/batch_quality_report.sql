WITH marked AS (
    SELECT *,
        row_number() OVER (PARTITION BY delivered) > 1 AS is_repeat,
        list_count([UNPACK(COLUMNS(* EXCLUDE (batch_time))::VARCHAR)]) = 9 AND isfinite(tx_amount) AS is_complete,
        EXISTS (FROM transactions t WHERE t.transaction_id = delivered.transaction_id) OR EXISTS (
            FROM tx_batches b WHERE b.transaction_id = delivered.transaction_id AND b.batch_time < delivered.batch_time
        ) AS is_known
    FROM tx_batches delivered
)
SELECT
    batch_time,
    count(*) AS n_rows,
    count(*) FILTER (is_repeat) AS n_repeats,
    count(*) FILTER (NOT is_complete) AS n_incomplete,
    count(*) FILTER (customer_id = -9999) AS n_unknown_customer,
    count(*) FILTER (epoch_us(batch_time) - epoch_us(tx_datetime) > 3600000000) AS n_late,
    count(*) FILTER (is_known) AS n_known,
    (epoch_us(batch_time) - epoch_us(lag(batch_time) OVER (ORDER BY batch_time))) // 1000000 AS gap_seconds
FROM marked
GROUP BY batch_time
