SELECT
    store_id,
    order_timestamp_hour,
    total_quantity,
    total_sales,
    coalesce(lag(total_quantity, 1) OVER earlier, 0) AS lag_total_quantity_1,
    coalesce(lag(total_quantity, 3) OVER earlier, 0) AS lag_total_quantity_3,
    coalesce(lag(total_quantity, 5) OVER earlier, 0) AS lag_total_quantity_5,
    coalesce(lag(total_sales, 1) OVER earlier, 0) AS lag_total_sales_1,
    coalesce(lag(total_sales, 3) OVER earlier, 0) AS lag_total_sales_3,
    coalesce(lag(total_sales, 5) OVER earlier, 0) AS lag_total_sales_5
FROM hourly_history
WINDOW earlier AS (
    PARTITION BY store_id, date_trunc('month', order_timestamp_hour) ORDER BY order_timestamp_hour
)
