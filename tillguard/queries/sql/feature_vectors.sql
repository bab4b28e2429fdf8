SELECT transaction_id, tx_datetime, hour, hour // 6 AS time_of_day,
    [tx_amount, terminal_id, hour, (hour // 6 = 0)::INT, (hour // 6 = 1)::INT, (hour // 6 = 2)::INT] AS features
FROM $scorable_rows
