-- uses: latest_lines
SELECT line_id, order_id, store_id, order_date, order_time,
    if(isnan(quantity), NULL, quantity) AS quantity,
    if(isnan(total_price), NULL, total_price) AS total_price,
    pizza_size, pizza_category, pizza_ingredients, received_at, deliveries
FROM latest_lines
