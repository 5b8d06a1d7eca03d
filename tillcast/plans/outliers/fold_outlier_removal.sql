-- uses: fold_rows
WITH fences AS (
    SELECT
        fold,
        quantile_cont(total_quantity::DOUBLE, 0.25) AS q1,
        quantile_cont(total_quantity::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM fold_rows
    WHERE role = 'train'
    GROUP BY fold
)
SELECT fold, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (total_quantity BETWEEN lower_fence AND upper_fence) AS kept_rows,
    count(*) FILTER (total_quantity NOT BETWEEN lower_fence AND upper_fence) AS removed_rows,
    avg(total_quantity) FILTER (total_quantity BETWEEN lower_fence AND upper_fence) AS kept_mean
FROM fold_rows JOIN fences USING (fold)
WHERE role = 'train'
GROUP BY ALL
