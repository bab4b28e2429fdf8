SELECT
    transaction_id,
    batch_time,
    coalesce(tx_amount / nullif(std[1], 0), 0) AS scaled_amount,
    coalesce(terminal_id / nullif(std[2], 0), 0) AS scaled_terminal,
    coalesce(hour / nullif(std[3], 0), 0) AS scaled_hour,
    coalesce((hour // 6 = 0)::INT / nullif(std[4], 0), 0) AS scaled_night,
    coalesce((hour // 6 = 1)::INT / nullif(std[5], 0), 0) AS scaled_morning,
    coalesce((hour // 6 = 2)::INT / nullif(std[6], 0), 0) AS scaled_afternoon
FROM (SELECT *, $deviations AS std FROM $scorable_deliveries)
