-- uses: labelled_hours
WITH fences AS (
    SELECT
        store_id,
        quantile_cont(total_quantity::DOUBLE, 0.25) AS q1,
        quantile_cont(total_quantity::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM labelled_hours
    GROUP BY store_id
)
SELECT store_id, count(*) AS hour_count, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (total_quantity < lower_fence) AS below_count,
    count(*) FILTER (total_quantity > upper_fence) AS above_count
FROM labelled_hours JOIN fences USING (store_id)
GROUP BY ALL
