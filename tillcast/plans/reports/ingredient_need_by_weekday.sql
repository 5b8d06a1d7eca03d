-- uses: read_lines, line_items, labelled_hours
WITH stores AS (SELECT store_id, sum(units) AS sold FROM read_lines GROUP BY ALL HAVING sold > 0),
items AS (SELECT store_id, ingredient, sum(units) AS used FROM line_items GROUP BY ALL HAVING used > 0),
weekdays AS (
    SELECT store_id, day_of_week,
        sum(total_quantity) / count(DISTINCT order_timestamp_hour::DATE) AS expected_units
    FROM labelled_hours
    GROUP BY ALL
)
SELECT store_id, day_of_week, ingredient, expected_units, used / sold AS portions_per_unit,
    expected_units * portions_per_unit AS expected_portions
FROM items JOIN stores USING (store_id) JOIN weekdays USING (store_id)
