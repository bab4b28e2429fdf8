WITH arrived AS (SELECT * FROM $exchanges WHERE n_messages > 0),
events AS (
    SELECT first_message_at AS time, 1 AS step FROM arrived
    UNION ALL
    SELECT greatest(first_message_at, first_result_at), -1 FROM arrived WHERE n_results > 0
)
SELECT
    date_trunc('minute', time) AS minute_start,
    count(*) FILTER (step = 1) AS n_arrived,
    count(*) FILTER (step = -1) AS n_answered,
    (sum(sum(step)) OVER (ORDER BY minute_start))::BIGINT AS backlog
FROM events
GROUP BY minute_start
