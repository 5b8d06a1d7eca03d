WITH categories AS (
    SELECT pizza_category, count(*) AS line_count, sum(count(*)) OVER () AS total
    FROM order_lines
    WHERE pizza_size = 'S'
    GROUP BY pizza_category
)
SELECT pizza_category, line_count,
    (((2000 * line_count + total) // (2 * total)) * 0.1)::DECIMAL(4, 1) AS share_pct
FROM categories
