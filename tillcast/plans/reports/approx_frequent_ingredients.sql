-- uses: line_items
SELECT ingredient, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_items
FROM line_items
GROUP BY ingredient
QUALIFY estimated_count >= 0.005 * total_items
