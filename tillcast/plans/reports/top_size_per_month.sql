-- uses: timed_lines
WITH sizes AS (
    SELECT month(sale_time)::INT AS month, pizza_size, sum(units)::BIGINT AS quantity FROM timed_lines GROUP BY ALL
)
SELECT * FROM sizes
QUALIFY row_number() OVER (PARTITION BY month ORDER BY quantity DESC NULLS LAST, pizza_size NULLS LAST) = 1
