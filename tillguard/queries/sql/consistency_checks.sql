WITH timed AS (
    SELECT DISTINCT *, floor((epoch_us(tx_datetime) - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00Z')) / 1e6) AS seconds
    FROM transactions
),
checked AS (
    SELECT transaction_id, tx_datetime, unnest([
        if(tx_time_seconds <> seconds, 'seconds', NULL),
        if(tx_time_days <> floor(seconds / 86400), 'days', NULL),
        if(tx_fraud NOT IN (0, 1), 'label', NULL),
        if(tx_fraud = 1 AND tx_fraud_scenario = 0 OR tx_fraud = 0 AND tx_fraud_scenario <> 0, 'scenario', NULL),
        if(isfinite(tx_amount) AND tx_amount <= 0, 'amount', NULL)
    ]) AS failed_check
    FROM timed
)
SELECT * FROM checked WHERE failed_check IS NOT NULL
