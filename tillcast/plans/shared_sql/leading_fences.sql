-- uses: labelled_hours
SELECT
    store_id,
    quantile_cont(total_quantity::DOUBLE, 0.25) AS q1,
    quantile_cont(total_quantity::DOUBLE, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence
FROM labelled_hours
WHERE store_index < 4 * store_rows // 5
GROUP BY store_id
