-- uses: upload_lines
SELECT
    *,
    nullif(fields[list_position(header, 'order_date')], '') AS order_date,
    nullif(fields[list_position(header, 'order_time')], '') AS order_time,
    nullif(fields[list_position(header, 'quantity')], '') AS quantity,
    nullif(fields[list_position(header, 'total_price')], '') AS total_price,
    nullif(fields[list_position(header, 'pizza_size')], '') AS pizza_size,
    nullif(fields[list_position(header, 'pizza_category')], '') AS pizza_category,
    nullif(fields[list_position(header, 'pizza_ingredients')], '') AS pizza_ingredients,
    ['order_date', 'order_time', 'quantity', 'total_price', 'pizza_size', 'pizza_category',
        'pizza_ingredients'] AS wanted,
    coalesce(list_sort([name FOR name IN header IF list_contains(wanted, name)]) = list_sort(wanted), false)
        AS header_ok,
    CASE
        WHEN NOT header_ok THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
        WHEN NOT regexp_full_match(quantity, 'NaN|-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
        WHEN NOT regexp_full_match(total_price, 'NaN|-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
    END AS reason
FROM upload_lines
