SELECT
    topic,
    msg_partition,
    lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS n_missing,
    lag(msg_time) OVER in_order AS time_before,
    msg_time AS time_after
FROM (SELECT 'input' AS topic, * FROM tx_messages UNION ALL SELECT 'result', * FROM result_messages)
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
