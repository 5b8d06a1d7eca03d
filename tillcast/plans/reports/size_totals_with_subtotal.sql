-- uses: read_lines
SELECT pizza_size, false AS is_subtotal, sum(units)::BIGINT AS quantity FROM read_lines GROUP BY pizza_size
UNION ALL
SELECT 'XL + XXL', true, sum(units)::BIGINT FROM read_lines WHERE pizza_size IN ('XL', 'XXL')
