WITH seconds AS (SELECT floor(epoch_us(msg_time) / 1e6) AS second, count(*) AS n FROM tx_messages GROUP BY ALL)
SELECT
    to_timestamp(floor(second / 3600) * 3600) AS hour_start,
    sum(n)::BIGINT AS n_messages,
    max(n) AS peak_per_second,
    to_timestamp(first(second ORDER BY n DESC, second)) AS peak_at,
    (count(*) FILTER (n > 50))::INTEGER AS seconds_over_50,
    (count(*) FILTER (n > 400))::INTEGER AS seconds_over_400
FROM seconds
GROUP BY ALL
