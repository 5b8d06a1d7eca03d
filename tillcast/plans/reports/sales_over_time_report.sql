-- uses: read_lines
SELECT 'weekday_hour' AS report, dayname(month_first) AS weekday, hour(time_of_day)::INT AS hour,
    NULL::DATE AS sale_date, NULL::INT AS month, sum(units)::BIGINT AS quantity
FROM read_lines
WHERE month_first IS NOT NULL AND time_of_day IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'day', NULL, NULL, mixed, NULL, sum(units)::BIGINT FROM read_lines WHERE mixed IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'month', NULL, NULL, NULL, month(mixed)::INT, sum(units)::BIGINT
FROM read_lines
WHERE mixed IS NOT NULL
GROUP BY ALL
