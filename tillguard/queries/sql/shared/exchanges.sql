-- Per transaction id: the number and the earliest time of its scorable messages and of its readable results.
SELECT transaction_id, coalesce(n_messages, 0) AS n_messages, coalesce(n_results, 0) AS n_results,
    first_message_at, first_result_at
FROM (
    SELECT transaction_id, count(*) AS n_messages, min(msg_time) AS first_message_at
    FROM $scorable_messages WHERE transaction_id IS NOT NULL GROUP BY ALL
)
FULL JOIN (
    SELECT transaction_id, count(*) AS n_results, min(msg_time) AS first_result_at FROM $readable_results GROUP BY ALL
) USING (transaction_id)
