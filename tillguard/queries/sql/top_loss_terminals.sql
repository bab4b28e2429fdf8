SELECT
    run_id,
    month,
    (row_number() OVER (PARTITION BY run_id, month ORDER BY round(sum(tx_amount), 2) DESC, terminal_id))::INTEGER
        AS position,
    terminal_id,
    count(*) AS n_missed,
    round(sum(tx_amount), 2) AS loss,
    sum(tx_amount) / sum(sum(tx_amount)) OVER (PARTITION BY run_id, month) AS loss_share
FROM $judged_scores
WHERE tx_fraud = 1 AND score <= 0.5 AND isfinite(tx_amount) AND tx_amount > 0
GROUP BY run_id, month, terminal_id
QUALIFY position <= 10
