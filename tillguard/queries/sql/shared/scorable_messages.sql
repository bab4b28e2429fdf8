SELECT *, hour(timezone('UTC', tx_datetime)) AS hour FROM $decoded_messages WHERE reject_reason IS NULL
