-- uses: timed_lines
WITH counted AS (SELECT * FROM timed_lines WHERE units IS NOT NULL),
hours AS (
    SELECT store_id, order_timestamp_hour, sum(units)::BIGINT AS total_quantity,
        count(DISTINCT order_id) AS order_count
    FROM counted
    GROUP BY ALL
),
fences AS (
    SELECT
        store_id,
        quantile_cont(total_quantity::DOUBLE, 0.25) AS q1,
        quantile_cont(total_quantity::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM hours
    GROUP BY store_id
),
top_orders AS (
    SELECT store_id, order_timestamp_hour, order_id AS top_order_id, sum(units)::BIGINT AS top_order_quantity
    FROM counted
    WHERE order_id IS NOT NULL
    GROUP BY store_id, order_timestamp_hour, order_id
    QUALIFY row_number() OVER (PARTITION BY store_id, order_timestamp_hour ORDER BY sum(units) DESC, order_id) = 1
)
SELECT store_id, order_timestamp_hour, total_quantity, upper_fence, order_count, top_order_id, top_order_quantity
FROM hours
JOIN fences USING (store_id)
LEFT JOIN top_orders USING (store_id, order_timestamp_hour)
WHERE total_quantity > upper_fence
