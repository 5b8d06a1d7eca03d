-- uses: line_items
WITH used AS (
    SELECT store_id, date_trunc('month', day_first)::DATE AS month_start, ingredient, sum(units) AS sold
    FROM line_items
    WHERE day_first IS NOT NULL
    GROUP BY ALL
    HAVING sold > 0
)
SELECT store_id, month_start,
    row_number() OVER (PARTITION BY store_id, month_start ORDER BY sold DESC, ingredient)::INT AS position,
    ingredient, sold::BIGINT AS quantity
FROM used
QUALIFY position <= 10
