WITH history AS (
    SELECT unnest(['tx_amount', 'terminal_id', 'hour']) AS feature, unnest([tx_amount, terminal_id, hour]) AS value
    FROM (SELECT DISTINCT * FROM $scorable_rows)
),
delivered AS (
    SELECT timezone('UTC', batch_time)::DATE AS batch_date,
        unnest(['tx_amount', 'terminal_id', 'hour']) AS feature, unnest([tx_amount, terminal_id, hour]) AS value
    FROM (SELECT DISTINCT * FROM $scorable_deliveries)
),
deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda j: sorted[(j * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM history GROUP BY feature)
),
sides AS (
    SELECT batch_date, feature, if(feature = 'hour', 24, 10) AS n_bins, count(*) AS n_rows,
        histogram(if(feature = 'hour', value::BIGINT, len(list_filter(cuts, lambda cut: cut < value)))) AS counts
    FROM (FROM delivered UNION ALL BY NAME FROM history) JOIN deciles USING (feature)
    GROUP BY ALL
),
shares AS (
    SELECT *, (coalesce(counts[bin], 0)::DOUBLE + 0.5) / (n_rows + 0.5 * n_bins) AS share
    FROM (SELECT *, unnest(range(n_bins)) AS bin FROM sides)
)
SELECT d.batch_date, feature, d.n_rows, sum((d.share - h.share) * ln(d.share / h.share)) AS psi
FROM shares d JOIN shares h USING (feature, bin)
WHERE d.batch_date IS NOT NULL AND h.batch_date IS NULL
GROUP BY ALL
