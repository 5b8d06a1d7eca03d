-- uses: lagged_hours
WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY order_timestamp_hour) - 1 AS hour_index FROM lagged_hours),
sized AS (SELECT *, max(hour_index) OVER () + 1 AS n FROM ranked),
per_fold AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM sized)
SELECT *, if(hour_index < n - (6 - fold) * (n // 6), 'train', 'test') AS role
FROM per_fold
WHERE hour_index < n - (5 - fold) * (n // 6)
