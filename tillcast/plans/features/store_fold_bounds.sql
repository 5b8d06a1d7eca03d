-- uses: labelled_hours
WITH per_fold AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM labelled_hours WHERE store_rows >= 6),
used AS (
    SELECT *, store_index < store_rows - (6 - fold) * (store_rows // 6) AS trains
    FROM per_fold
    WHERE store_index < store_rows - (5 - fold) * (store_rows // 6)
)
SELECT
    store_id,
    fold,
    count(*) FILTER (trains) AS train_rows,
    count(*) FILTER (NOT trains) AS test_rows,
    min(order_timestamp_hour) FILTER (trains) AS train_start,
    max(order_timestamp_hour) FILTER (trains) AS train_end,
    min(order_timestamp_hour) FILTER (NOT trains) AS test_start,
    max(order_timestamp_hour) FILTER (NOT trains) AS test_end
FROM used
GROUP BY store_id, fold
