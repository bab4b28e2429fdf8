WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY t) AS copy_no, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS n_present
    FROM transactions t
),
judged AS (
    SELECT tx_fraud, tx_amount,
        CASE
            WHEN copy_no > 1 THEN 1
            WHEN n_present < 9 OR NOT isfinite(tx_amount) THEN 2
            WHEN tx_amount > $fence THEN 3
            WHEN customer_id = -9999 THEN 4
            ELSE 5
        END AS removed_by
    FROM numbered
)
SELECT
    rule_no,
    rule,
    count(removed_by) AS rows_in,
    count(*) FILTER (removed_by = rule_no) AS rows_removed,
    count(*) FILTER (removed_by = rule_no AND tx_fraud = 1) AS fraud_removed,
    coalesce(
        sum(tx_amount) FILTER (removed_by = rule_no AND tx_fraud = 1 AND isfinite(tx_amount) AND tx_amount > 0), 0
    ) AS fraud_amount_removed
FROM (VALUES (1, 'repeat'), (2, 'missing'), (3, 'outlier'), (4, 'unknown_customer')) rules (rule_no, rule)
LEFT JOIN judged ON removed_by >= rule_no
GROUP BY ALL
