SELECT * FROM $complete_rows WHERE tx_amount <= $fence AND customer_id <> -9999
