-- uses: lagged_hours
SELECT
    store_id,
    order_timestamp_hour,
    total_quantity AS target,
    [hour, month, day_of_week]::DOUBLE[] AS calendar,
    calendar || [
        lag_total_quantity_1, lag_total_quantity_3, lag_total_quantity_5,
        lag_total_sales_1, lag_total_sales_3, lag_total_sales_5
    ]::DOUBLE[] AS quantity_sales,
    quantity_sales || [
        lag_s_count_1, lag_s_count_3, lag_s_count_5,
        lag_m_count_1, lag_m_count_3, lag_m_count_5,
        lag_l_count_1, lag_l_count_3, lag_l_count_5,
        lag_xl_count_1, lag_xl_count_3, lag_xl_count_5,
        lag_xxl_count_1, lag_xxl_count_3, lag_xxl_count_5,
        lag_classic_1, lag_classic_3, lag_classic_5,
        lag_chicken_1, lag_chicken_3, lag_chicken_5,
        lag_supreme_1, lag_supreme_3, lag_supreme_5,
        lag_veggie_1, lag_veggie_3, lag_veggie_5
    ]::DOUBLE[] AS all_lags
FROM lagged_hours
