-- uses: upload_lines
WITH cells AS (
    SELECT file_id, line_no, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name,
        unnest(fields) AS field
    FROM upload_lines
    WHERE len(fields) = len(header)
),
found AS (SELECT *, if(line_no > 1, nullif(field, ''), NULL) AS text FROM cells)
SELECT file_id, position, column_name,
    CASE
        WHEN bool_and(regexp_full_match(text, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(text, 'NaN|-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN bool_and(regexp_full_match(text, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) THEN 'time'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS value_count
FROM found
GROUP BY file_id, position, column_name
