-- uses: timed_lines
SELECT order_timestamp_hour, row_number() OVER (ORDER BY order_timestamp_hour)::INT AS position,
    sum(units)::BIGINT AS total_quantity, sum(revenue)::DECIMAL(20, 2) AS total_sales
FROM timed_lines
GROUP BY order_timestamp_hour
ORDER BY order_timestamp_hour
LIMIT 20
