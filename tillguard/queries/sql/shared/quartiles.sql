-- One row: the amounts at ranks ceil(n/4) and ceil(3n/4) of the complete rows, null if there are none.
SELECT min(tx_amount) FILTER (4 * position >= n) AS q1, min(tx_amount) FILTER (4 * position >= 3 * n) AS q3
FROM (SELECT tx_amount, row_number() OVER (ORDER BY tx_amount) AS position, count(*) OVER () AS n FROM $complete_rows)
