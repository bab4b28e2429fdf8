WITH names AS (SELECT column_name FROM (DESCRIBE transactions)),
numbers AS (SELECT * REPLACE (floor(epoch_us(tx_datetime) / 1e6) AS tx_datetime) FROM transactions),
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM numbers) ON COLUMNS(*) INTO NAME column_name VALUE value)
    WHERE isfinite(value)
    GROUP BY ALL
)
SELECT
    column_name,
    ((SELECT count(*) FROM transactions) - coalesce(sum(n), 0))::BIGINT AS n_missing,
    coalesce(sum(n), 0)::BIGINT AS n_present,
    count(value) AS n_distinct,
    min(value) AS min_value,
    max(value) AS max_value,
    first(value ORDER BY n DESC, value) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
