SELECT *
FROM (SELECT * EXCLUDE (msg_partition, msg_offset, msg_time, reject_reason) FROM $decoded_messages)
WHERE COLUMNS(*) IS NOT NULL AND tx_amount <= $fence AND customer_id <> -9999
EXCEPT
SELECT * FROM transactions
