-- Each request with its id and the newest model's probability, or the reason for refusing it.
WITH models AS $newest_model, requests AS $validated_requests, inputs AS (FROM requests WHERE reject_reason IS NULL)
SELECT request_id, scored.transaction_id, fraud_probability, requests.reject_reason
FROM requests LEFT JOIN $scored_inputs scored USING (request_id)
