UNPIVOT (
    SELECT
        count(*) FILTER (line_id IS NULL) AS line_id,
        count(*) FILTER (order_id IS NULL) AS order_id,
        count(*) FILTER (store_id IS NULL) AS store_id,
        count(*) FILTER (order_date IS NULL) AS order_date,
        count(*) FILTER (quantity IS NULL OR isnan(quantity)) AS quantity,
        count(*) FILTER (total_price IS NULL OR isnan(total_price)) AS total_price,
        count(*) FILTER (pizza_size IS NULL) AS pizza_size,
        count(*) FILTER (pizza_category IS NULL) AS pizza_category,
        count(*) FILTER (pizza_ingredients IS NULL) AS pizza_ingredients,
        count(*) FILTER (received_at IS NULL) AS received_at
    FROM order_lines
) ON COLUMNS(*) INTO NAME column_name VALUE missing
