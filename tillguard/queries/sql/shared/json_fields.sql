-- For the caller's `texts`: whether each is one JSON object, and maps from its field names to their last value
-- as JSON, as an integer, as a finite number and as a time.
WITH objects AS (
    SELECT *, coalesce(if(json_valid(text), json_type(text) = 'OBJECT', false), false) AS is_object FROM texts
),
members AS (
    SELECT text, key, arg_max(value, id) AS value
    FROM (SELECT DISTINCT text FROM objects WHERE is_object), json_each(text)
    GROUP BY ALL
),
typed AS (
    SELECT text, key, value, json_type(value) AS kind, (value ->> '$') AS content,
        if(kind IN ('BIGINT', 'UBIGINT'), TRY_CAST(content AS BIGINT), NULL) AS whole,
        if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(content AS DOUBLE), NULL) AS number,
        kind = 'VARCHAR' AND regexp_full_match(
            content, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
        ) AS is_time,
        TRY_CAST(content || if(regexp_matches(content, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ) AS time
    FROM members
),
maps AS (
    SELECT text,
        map(list(key), list(value)) AS fields,
        map(list(key), list(whole)) AS integers,
        map(list(key), list(if(isfinite(number), number, NULL))) AS numbers,
        map(list(key), list(if(is_time, time, NULL))) AS times
    FROM typed
    GROUP BY text
)
SELECT * FROM objects LEFT JOIN maps USING (text)
