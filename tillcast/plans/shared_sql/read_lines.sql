SELECT
    *,
    TRY_CAST(quantity::VARCHAR AS DECIMAL(10, 0))::BIGINT AS units,
    TRY_CAST(total_price::VARCHAR AS DECIMAL(10, 2)) AS revenue,
    (revenue * 100)::BIGINT AS cents,
    string_split(replace(order_date, '-', '/'), '/') AS parts,
    regexp_full_match(order_date, '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}') AND parts[3] <> '0000' AS shaped,
    if(shaped, TRY_CAST(concat_ws('-', parts[3], parts[2], parts[1]) AS DATE), NULL) AS day_first,
    if(shaped, TRY_CAST(concat_ws('-', parts[3], parts[1], parts[2]) AS DATE), NULL) AS swapped,
    if(contains(order_date, '-'), NULL, swapped) AS month_first,
    coalesce(day_first, swapped) AS mixed,
    if(regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'),
        TRY_CAST(order_time AS TIME), NULL) AS time_of_day,
    day_first + time_of_day AS sale_time,
    date_trunc('hour', sale_time) AS order_timestamp_hour
FROM order_lines
