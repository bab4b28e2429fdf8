WITH models AS $newest_model, inputs AS $scorable_messages,
windowed AS (
    SELECT decoded.reject_reason, fraud_probability,
        to_timestamp((floor(epoch_us(decoded.msg_time) / 900e6) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM $decoded_messages decoded LEFT JOIN $scored_inputs USING (msg_partition, msg_offset)
)
SELECT
    window_start,
    count(*) AS n_messages,
    count(*) FILTER (reject_reason = 'malformed') AS n_malformed,
    count(*) FILTER (reject_reason <> 'malformed') AS n_unscorable,
    count(*) FILTER (fraud_probability > 0.5) AS n_flagged,
    avg(fraud_probability) AS mean_probability,
    count(reject_reason) / count(*) AS reject_rate
FROM windowed
GROUP BY window_start
