-- uses: timed_lines
WITH slots AS (
    SELECT store_id, dayname(sale_time) AS weekday, hour(sale_time)::INT AS hour, sum(units)::BIGINT AS quantity
    FROM timed_lines
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY store_id, weekday ORDER BY quantity DESC NULLS LAST, hour) = 1 AS is_peak
FROM slots
