-- uses: checked_records
SELECT file_id, line_no, store_id, order_date, order_time,
    TRY_CAST(nullif(quantity, 'NaN') AS DOUBLE) AS quantity,
    TRY_CAST(nullif(total_price, 'NaN') AS DOUBLE) AS total_price,
    pizza_size, pizza_category, pizza_ingredients
FROM checked_records
WHERE line_no > 1 AND reason IS NULL
