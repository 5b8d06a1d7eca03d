-- uses: read_lines
SELECT 'pizza_size' AS dimension, pizza_size AS dimension_value, hour(time_of_day)::INT AS hour,
    sum(units)::BIGINT AS quantity
FROM read_lines
WHERE time_of_day IS NOT NULL AND pizza_size IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'pizza_category' AS dimension, pizza_category AS dimension_value, hour(time_of_day)::INT AS hour,
    sum(units)::BIGINT AS quantity
FROM read_lines
WHERE time_of_day IS NOT NULL AND pizza_category IS NOT NULL
GROUP BY ALL
