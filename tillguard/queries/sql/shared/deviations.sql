-- The scaler of the history: a list of six sample standard deviations, 0 with fewer than two rows.
SELECT list_transform(
    [
        stddev_samp(tx_amount), stddev_samp(terminal_id), stddev_samp(hour),
        stddev_samp((hour // 6 = 0)::INT), stddev_samp((hour // 6 = 1)::INT), stddev_samp((hour // 6 = 2)::INT)
    ],
    lambda deviation: coalesce(deviation, 0)
)
FROM (SELECT DISTINCT * FROM $scorable_rows)
