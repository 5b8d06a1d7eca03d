-- uses: latest_lines, checked_records
WITH uploaded AS (
    SELECT
        store_id,
        TRY_CAST(TRY_CAST(quantity AS DOUBLE)::VARCHAR AS DECIMAL(10, 0))::BIGINT AS units,
        TRY_CAST(TRY_CAST(total_price AS DOUBLE)::VARCHAR AS DECIMAL(10, 2)) AS revenue,
        string_split(replace(order_date, '-', '/'), '/') AS parts,
        CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}') AND parts[3] <> '0000'
            AND regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(concat_ws('-', parts[3], parts[2], parts[1]) AS DATE)
        END AS sale_date
    FROM checked_records
    WHERE line_no > 1 AND reason IS NULL
        AND file_id IN (SELECT min(file_id) FROM order_files GROUP BY store_id, csv_text)
)
SELECT store_id, channel, sale_date, count(*) AS line_count, sum(units)::BIGINT AS total_quantity,
    sum(revenue)::DECIMAL(20, 2) AS total_sales
FROM (
    SELECT store_id, 'till' AS channel, sale_time::DATE AS sale_date, units, revenue FROM latest_lines
    UNION ALL
    SELECT store_id, 'upload', sale_date, units, revenue FROM uploaded
)
GROUP BY store_id, channel, sale_date
