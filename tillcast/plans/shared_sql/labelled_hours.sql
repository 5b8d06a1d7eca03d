SELECT
    *,
    (dayofweek(order_timestamp_hour) + 1)::INT AS day_of_week,
    month(order_timestamp_hour)::INT AS month,
    hour(order_timestamp_hour)::INT AS hour,
    row_number() OVER (PARTITION BY store_id ORDER BY order_timestamp_hour) - 1 AS store_index,
    count(*) OVER (PARTITION BY store_id) AS store_rows
FROM hourly_history
WHERE total_quantity IS NOT NULL
