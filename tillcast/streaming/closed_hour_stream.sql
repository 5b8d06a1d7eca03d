-- uses: timed_lines
WITH counted AS (
    SELECT DISTINCT line_id, store_id, sale_time, order_timestamp_hour, units, revenue
    FROM timed_lines
    WHERE received_at < order_timestamp_hour + INTERVAL 3 HOUR
)
SELECT store_id, order_timestamp_hour, count(*) AS line_count, sum(units)::BIGINT AS total_quantity,
    sum(revenue)::DECIMAL(20, 2) AS total_sales
FROM counted
GROUP BY ALL
