-- uses: timed_lines
SELECT
    store_id,
    day_first AS sale_date,
    sum(CASE WHEN pizza_size = 'S' THEN units ELSE 0 END)::BIGINT AS s_count,
    sum(CASE WHEN pizza_size = 'M' THEN units ELSE 0 END)::BIGINT AS m_count,
    sum(CASE WHEN pizza_size = 'L' THEN units ELSE 0 END)::BIGINT AS l_count,
    sum(CASE WHEN pizza_size = 'XL' THEN units ELSE 0 END)::BIGINT AS xl_count,
    sum(CASE WHEN pizza_size = 'XXL' THEN units ELSE 0 END)::BIGINT AS xxl_count,
    sum(CASE WHEN pizza_category = 'Classic' THEN units ELSE 0 END)::BIGINT AS classic,
    sum(CASE WHEN pizza_category = 'Chicken' THEN units ELSE 0 END)::BIGINT AS chicken,
    sum(CASE WHEN pizza_category = 'Supreme' THEN units ELSE 0 END)::BIGINT AS supreme,
    sum(CASE WHEN pizza_category = 'Veggie' THEN units ELSE 0 END)::BIGINT AS veggie,
    sum(units)::BIGINT AS total_quantity,
    sum(revenue)::DECIMAL(20, 2) AS total_sales
FROM timed_lines
GROUP BY ALL
