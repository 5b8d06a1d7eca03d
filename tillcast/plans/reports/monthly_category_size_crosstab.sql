-- uses: read_lines
WITH dated AS (
    SELECT *, date_trunc('month', day_first)::DATE AS month_start FROM read_lines WHERE day_first IS NOT NULL
)
SELECT
    CASE grouping(month_start, pizza_category) WHEN 0 THEN 'category' WHEN 1 THEN 'month' ELSE 'all' END
        AS row_level,
    month_start,
    pizza_category,
    coalesce(sum(revenue) FILTER (pizza_size = 'S'), 0)::DECIMAL(20, 2) AS s_revenue,
    coalesce(sum(revenue) FILTER (pizza_size = 'M'), 0)::DECIMAL(20, 2) AS m_revenue,
    coalesce(sum(revenue) FILTER (pizza_size = 'L'), 0)::DECIMAL(20, 2) AS l_revenue,
    coalesce(sum(revenue) FILTER (pizza_size = 'XL'), 0)::DECIMAL(20, 2) AS xl_revenue,
    coalesce(sum(revenue) FILTER (pizza_size = 'XXL'), 0)::DECIMAL(20, 2) AS xxl_revenue,
    coalesce(sum(revenue) FILTER (pizza_size IS NULL OR pizza_size NOT IN ('S', 'M', 'L', 'XL', 'XXL')), 0)
        ::DECIMAL(20, 2) AS other_revenue,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue
FROM dated
GROUP BY ROLLUP (month_start, pizza_category)
