SELECT
    store_id,
    order_timestamp_hour,
    (dayofweek(order_timestamp_hour) + 1)::INT AS day_of_week,
    month(order_timestamp_hour)::INT AS month,
    hour(order_timestamp_hour)::INT AS hour,
    s_count, m_count, l_count, xl_count, xxl_count, classic, chicken, supreme, veggie,
    total_quantity, total_sales,
    coalesce(lag(total_quantity, 1) OVER earlier, 0) AS lag_total_quantity_1,
    coalesce(lag(total_quantity, 3) OVER earlier, 0) AS lag_total_quantity_3,
    coalesce(lag(total_quantity, 5) OVER earlier, 0) AS lag_total_quantity_5,
    coalesce(lag(total_sales, 1) OVER earlier, 0) AS lag_total_sales_1,
    coalesce(lag(total_sales, 3) OVER earlier, 0) AS lag_total_sales_3,
    coalesce(lag(total_sales, 5) OVER earlier, 0) AS lag_total_sales_5,
    coalesce(lag(s_count, 1) OVER earlier, 0) AS lag_s_count_1,
    coalesce(lag(s_count, 3) OVER earlier, 0) AS lag_s_count_3,
    coalesce(lag(s_count, 5) OVER earlier, 0) AS lag_s_count_5,
    coalesce(lag(m_count, 1) OVER earlier, 0) AS lag_m_count_1,
    coalesce(lag(m_count, 3) OVER earlier, 0) AS lag_m_count_3,
    coalesce(lag(m_count, 5) OVER earlier, 0) AS lag_m_count_5,
    coalesce(lag(l_count, 1) OVER earlier, 0) AS lag_l_count_1,
    coalesce(lag(l_count, 3) OVER earlier, 0) AS lag_l_count_3,
    coalesce(lag(l_count, 5) OVER earlier, 0) AS lag_l_count_5,
    coalesce(lag(xl_count, 1) OVER earlier, 0) AS lag_xl_count_1,
    coalesce(lag(xl_count, 3) OVER earlier, 0) AS lag_xl_count_3,
    coalesce(lag(xl_count, 5) OVER earlier, 0) AS lag_xl_count_5,
    coalesce(lag(xxl_count, 1) OVER earlier, 0) AS lag_xxl_count_1,
    coalesce(lag(xxl_count, 3) OVER earlier, 0) AS lag_xxl_count_3,
    coalesce(lag(xxl_count, 5) OVER earlier, 0) AS lag_xxl_count_5,
    coalesce(lag(classic, 1) OVER earlier, 0) AS lag_classic_1,
    coalesce(lag(classic, 3) OVER earlier, 0) AS lag_classic_3,
    coalesce(lag(classic, 5) OVER earlier, 0) AS lag_classic_5,
    coalesce(lag(chicken, 1) OVER earlier, 0) AS lag_chicken_1,
    coalesce(lag(chicken, 3) OVER earlier, 0) AS lag_chicken_3,
    coalesce(lag(chicken, 5) OVER earlier, 0) AS lag_chicken_5,
    coalesce(lag(supreme, 1) OVER earlier, 0) AS lag_supreme_1,
    coalesce(lag(supreme, 3) OVER earlier, 0) AS lag_supreme_3,
    coalesce(lag(supreme, 5) OVER earlier, 0) AS lag_supreme_5,
    coalesce(lag(veggie, 1) OVER earlier, 0) AS lag_veggie_1,
    coalesce(lag(veggie, 3) OVER earlier, 0) AS lag_veggie_3,
    coalesce(lag(veggie, 5) OVER earlier, 0) AS lag_veggie_5
FROM hourly_history
WINDOW earlier AS (
    PARTITION BY store_id, date_trunc('month', order_timestamp_hour) ORDER BY order_timestamp_hour
)
