WITH requests AS $validated_requests,
checks AS (
    UNPIVOT (
        SELECT request_id, fields, COLUMNS(* EXCLUDE (request_id, fields, is_object, hour, reject_reason)) IS NULL
        FROM requests WHERE is_object
    )
    ON COLUMNS(* EXCLUDE (request_id, fields)) INTO NAME field VALUE failed
)
SELECT request_id, 'body' AS field, 'malformed' AS problem FROM requests WHERE NOT is_object
UNION ALL
SELECT request_id, field,
    CASE
        WHEN fields IS NULL OR NOT map_contains(fields, field) THEN 'missing'
        WHEN (fields[field] ->> '$') IS NULL THEN 'null'
        ELSE 'invalid'
    END
FROM checks
WHERE failed
