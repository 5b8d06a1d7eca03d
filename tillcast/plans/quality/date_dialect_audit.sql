-- uses: read_lines
SELECT
    store_id,
    count(*) AS line_count,
    count(lines.day_first) AS day_first,
    count(lines.month_first) AS month_first,
    count(lines.mixed) AS mixed,
    count(*) FILTER (lines.day_first <> lines.month_first) AS conflicting,
    count(*) - count(lines.mixed) AS unreadable
FROM read_lines AS lines
GROUP BY store_id
