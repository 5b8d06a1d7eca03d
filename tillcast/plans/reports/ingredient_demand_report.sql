-- uses: line_items
SELECT ingredient, sum(units)::BIGINT AS quantity FROM line_items GROUP BY ingredient HAVING sum(units) > 0
