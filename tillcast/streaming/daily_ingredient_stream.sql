-- uses: line_items
SELECT day_first AS sale_date, ingredient, sum(units)::BIGINT AS quantity
FROM line_items
WHERE day_first IS NOT NULL
GROUP BY ALL
