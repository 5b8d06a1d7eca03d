-- uses: read_lines
SELECT
    store_id,
    count(*) FILTER (day_first = received_at::DATE) AS day_first_matches,
    count(*) FILTER (swapped = received_at::DATE) AS month_first_matches,
    if(month_first_matches > day_first_matches, count(*) FILTER (day_first <> swapped), 0) AS misdated_lines,
    if(month_first_matches > day_first_matches, count(swapped) FILTER (day_first IS NULL), 0) AS lost_lines,
    CASE
        WHEN month_first_matches > day_first_matches THEN 'month_first'
        WHEN month_first_matches < day_first_matches THEN 'day_first'
        ELSE 'unknown'
    END AS date_order
FROM read_lines
GROUP BY store_id
