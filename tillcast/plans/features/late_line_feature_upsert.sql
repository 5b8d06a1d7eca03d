-- uses: timed_lines
WITH lines_by_build AS (
    SELECT 'first' AS build, * FROM timed_lines WHERE received_at::DATE <= day_first
    UNION ALL
    SELECT 'full', * FROM timed_lines
),
hours AS (
    SELECT build, store_id, order_timestamp_hour, sum(units)::BIGINT AS total_quantity,
        sum(revenue)::DECIMAL(20, 2) AS total_sales
    FROM lines_by_build
    GROUP BY ALL
),
builds AS (
    SELECT
        *,
        coalesce(lag(total_quantity, 1) OVER earlier, 0) AS lag_total_quantity_1,
        coalesce(lag(total_quantity, 3) OVER earlier, 0) AS lag_total_quantity_3,
        coalesce(lag(total_quantity, 5) OVER earlier, 0) AS lag_total_quantity_5,
        coalesce(lag(total_sales, 1) OVER earlier, 0) AS lag_total_sales_1,
        coalesce(lag(total_sales, 3) OVER earlier, 0) AS lag_total_sales_3,
        coalesce(lag(total_sales, 5) OVER earlier, 0) AS lag_total_sales_5
    FROM hours
    WINDOW earlier AS (
        PARTITION BY build, store_id, date_trunc('month', order_timestamp_hour) ORDER BY order_timestamp_hour
    )
)
SELECT
    fresh.* EXCLUDE (build),
    CASE
        WHEN old.build IS NULL THEN 'inserted'
        WHEN fresh.total_quantity IS NOT DISTINCT FROM old.total_quantity
            AND fresh.total_sales IS NOT DISTINCT FROM old.total_sales
            AND fresh.lag_total_quantity_1 IS NOT DISTINCT FROM old.lag_total_quantity_1
            AND fresh.lag_total_quantity_3 IS NOT DISTINCT FROM old.lag_total_quantity_3
            AND fresh.lag_total_quantity_5 IS NOT DISTINCT FROM old.lag_total_quantity_5
            AND fresh.lag_total_sales_1 IS NOT DISTINCT FROM old.lag_total_sales_1
            AND fresh.lag_total_sales_3 IS NOT DISTINCT FROM old.lag_total_sales_3
            AND fresh.lag_total_sales_5 IS NOT DISTINCT FROM old.lag_total_sales_5 THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM (SELECT * FROM builds WHERE build = 'full') AS fresh
LEFT JOIN (SELECT * FROM builds WHERE build = 'first') AS old USING (store_id, order_timestamp_hour)
