WITH files AS (
    SELECT file_id, store_id,
        regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM order_files
),
numbered AS (
    SELECT file_id, store_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM files
),
split AS (
    SELECT *,
        CASE WHEN line <> '' AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN [
            if(starts_with(field, ',"'), replace(field[3:-2], '""', '"'), field[2:])
            FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')
        ] END AS fields
    FROM numbered
    WHERE line_no = 1 OR line <> ''
)
SELECT split.*, first_line.fields AS header
FROM split
JOIN split AS first_line ON first_line.file_id = split.file_id AND first_line.line_no = 1
