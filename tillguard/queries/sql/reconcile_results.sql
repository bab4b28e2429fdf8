SELECT transaction_id, n_messages, n_results,
    CASE
        WHEN n_results = 0 THEN 'unanswered'
        WHEN n_messages = 0 THEN 'orphan'
        WHEN n_results < n_messages THEN 'too_few'
        ELSE 'too_many'
    END AS status,
    first_message_at, first_result_at
FROM $exchanges
WHERE n_messages <> n_results
