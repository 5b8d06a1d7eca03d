-- uses: fold_rows
WITH training AS (SELECT * FROM fold_rows WHERE role = 'train'),
overall AS (SELECT fold, avg(total_quantity) AS training_mean FROM training GROUP BY ALL),
slots AS (SELECT fold, store_id, day_of_week, hour, avg(total_quantity) AS slot_mean FROM training GROUP BY ALL),
forecasts AS (
    SELECT fold, total_quantity,
        unnest(['training_mean', 'previous_row', 'weekday_hour_mean']) AS baseline,
        unnest([training_mean, lag_total_quantity_1, coalesce(slot_mean, training_mean)]) AS predicted
    FROM fold_rows
    JOIN overall USING (fold)
    LEFT JOIN slots USING (fold, store_id, day_of_week, hour)
    WHERE role = 'test'
)
SELECT baseline, fold, count(*) AS test_rows, avg((total_quantity - predicted) ** 2) AS mse,
    avg(abs(total_quantity - predicted)) AS mae, sqrt(mse) AS rmse
FROM forecasts
GROUP BY baseline, fold
