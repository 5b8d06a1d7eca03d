-- uses: timed_lines
SELECT
    line_id,
    store_id,
    sale_time AS order_timestamp,
    (dayofweek(sale_time) + 1)::INT AS day_of_week,
    month(sale_time)::INT AS month,
    hour(sale_time)::INT AS hour,
    units AS quantity,
    revenue AS total_price,
    pizza_size,
    pizza_category,
    string_split(pizza_ingredients, ', ') AS ingredients
FROM timed_lines
