-- uses: read_lines
SELECT *, count(*) OVER (PARTITION BY line_id) AS deliveries
FROM read_lines
QUALIFY row_number() OVER (
    PARTITION BY line_id
    ORDER BY received_at DESC, order_id DESC NULLS LAST, store_id DESC, order_date DESC NULLS LAST,
        order_time DESC NULLS LAST, quantity DESC NULLS LAST, total_price DESC NULLS LAST,
        pizza_size DESC NULLS LAST, pizza_category DESC NULLS LAST, pizza_ingredients DESC NULLS LAST
) = 1
