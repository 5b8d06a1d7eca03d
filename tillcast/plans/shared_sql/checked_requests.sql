-- DuckDB's JSON reader tolerates trailing commas, NaN and Infinity, so these are looked for outside strings.
WITH objects AS (
    SELECT DISTINCT request_body, TRY_CAST(request_body AS JSON) AS document
    FROM score_requests
    WHERE json_valid(request_body) AND regexp_matches(request_body, '^[ \t\r\n]*\{')
        AND NOT regexp_matches(regexp_replace(request_body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
),
fields AS (
    SELECT request_body, entry.key, arg_max_null(entry.value ->> '$', entry.id) AS text
    FROM objects, json_each(document) AS entry
    WHERE entry.key IN ('hour', 'day_of_week', 'month')
    GROUP BY ALL
),
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM fields
),
bodies AS (
    SELECT request_body, count(key) AS named,
        max(number) FILTER (key = 'hour') AS hour,
        max(number) FILTER (key = 'day_of_week') AS day_of_week,
        max(number) FILTER (key = 'month') AS month
    FROM objects LEFT JOIN numbers USING (request_body)
    GROUP BY request_body
)
SELECT request_id, received_at, hour, day_of_week, month,
    CASE
        WHEN named IS NULL THEN 'not_an_object'
        WHEN named < 3 THEN 'missing_field'
        WHEN hour IS NULL OR day_of_week IS NULL OR month IS NULL THEN 'not_a_number'
    END AS error,
    CASE WHEN error <> 'not_an_object' THEN concat_ws(',', if(hour IS NULL, 'hour', NULL),
        if(day_of_week IS NULL, 'day_of_week', NULL), if(month IS NULL, 'month', NULL)) END AS bad_fields
FROM score_requests LEFT JOIN bodies USING (request_body)
