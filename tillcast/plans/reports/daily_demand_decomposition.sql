WITH sold AS (
    SELECT store_id, order_timestamp_hour::DATE AS sale_date, sum(total_quantity)::BIGINT AS quantity
    FROM hourly_history
    WHERE total_quantity IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold
    GROUP BY store_id
),
trended AS (
    SELECT store_id, sale_date, coalesce(sold.quantity, 0) AS quantity,
        if(count(*) OVER week = 7, avg(coalesce(sold.quantity, 0)) OVER week, NULL) AS trend
    FROM calendar
    LEFT JOIN sold USING (store_id, sale_date)
    WINDOW week AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
effects AS (
    SELECT store_id, weekday, if(count(raw) OVER store = 7, raw - avg(raw) OVER store, NULL) AS weekday_effect
    FROM (SELECT store_id, dayofweek(sale_date) AS weekday, avg(quantity - trend) AS raw FROM trended GROUP BY ALL)
    WINDOW store AS (PARTITION BY store_id)
)
SELECT trended.*, weekday_effect, quantity - trend - weekday_effect AS remainder
FROM trended
JOIN effects ON effects.store_id = trended.store_id AND weekday = dayofweek(sale_date)
