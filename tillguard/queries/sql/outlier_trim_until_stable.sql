WITH RECURSIVE
ranked AS MATERIALIZED (SELECT tx_amount, tx_fraud, row_number() OVER (ORDER BY tx_amount) AS position FROM $complete_rows),
steps AS (
    SELECT 0 AS round_no, count(*) AS rows_in, NULL::DOUBLE AS q1, NULL::DOUBLE AS q3, NULL::DOUBLE AS fence,
        0::BIGINT AS rows_removed, 0::BIGINT AS fraud_removed
    FROM ranked
    UNION ALL
    SELECT round_no + 1, remaining, low.tx_amount, high.tx_amount,
        high.tx_amount + 3 * (high.tx_amount - low.tx_amount), count(gone.position), count(*) FILTER (gone.tx_fraud = 1)
    FROM (SELECT round_no, rows_in - rows_removed AS remaining FROM steps WHERE round_no = 0 OR rows_removed > 0)
    JOIN ranked low ON low.position = ceil(remaining / 4)
    JOIN ranked high ON high.position = ceil(3 * remaining / 4)
    LEFT JOIN ranked gone
        ON gone.position <= remaining AND gone.tx_amount > high.tx_amount + 3 * (high.tx_amount - low.tx_amount)
    GROUP BY ALL
)
SELECT * FROM steps WHERE round_no > 0
