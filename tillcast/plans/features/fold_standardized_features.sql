-- uses: fold_rows
WITH wide AS (
    SELECT store_id, order_timestamp_hour, fold, role,
        COLUMNS('^(hour|month|day_of_week|lag_total_.*)$')::DOUBLE
    FROM fold_rows
),
long AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (store_id, order_timestamp_hour, fold, role)) INTO NAME feature VALUE x
),
scales AS (
    SELECT fold, feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM long
    WHERE role = 'train'
    GROUP BY fold, feature
)
SELECT
    store_id,
    order_timestamp_hour,
    fold,
    max((x - mean) / deviation) FILTER (feature = 'hour') AS hour,
    max((x - mean) / deviation) FILTER (feature = 'month') AS month,
    max((x - mean) / deviation) FILTER (feature = 'day_of_week') AS day_of_week,
    max((x - mean) / deviation) FILTER (feature = 'lag_total_quantity_1') AS lag_total_quantity_1,
    max((x - mean) / deviation) FILTER (feature = 'lag_total_quantity_3') AS lag_total_quantity_3,
    max((x - mean) / deviation) FILTER (feature = 'lag_total_quantity_5') AS lag_total_quantity_5,
    max((x - mean) / deviation) FILTER (feature = 'lag_total_sales_1') AS lag_total_sales_1,
    max((x - mean) / deviation) FILTER (feature = 'lag_total_sales_3') AS lag_total_sales_3,
    max((x - mean) / deviation) FILTER (feature = 'lag_total_sales_5') AS lag_total_sales_5
FROM long JOIN scales USING (fold, feature)
WHERE role = 'test'
GROUP BY store_id, order_timestamp_hour, fold
