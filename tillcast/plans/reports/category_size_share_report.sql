-- uses: read_lines
WITH products AS (
    SELECT pizza_category, pizza_size, sum(revenue) AS income, sum(cents) AS earned, sum(units) AS sold,
        sum(sum(cents)) OVER () AS all_earned, sum(sum(units)) OVER () AS all_sold
    FROM read_lines
    GROUP BY pizza_category, pizza_size
)
SELECT
    pizza_category,
    pizza_size,
    income::DECIMAL(20, 2) AS total_income,
    (sign(earned) * sign(all_earned) * ((20000 * abs(earned) + abs(all_earned)) // nullif(2 * abs(all_earned), 0))
        * 0.01)::DECIMAL(20, 2) AS income_pct,
    sold::BIGINT AS quantity,
    (sign(sold) * sign(all_sold) * ((20000 * abs(sold) + abs(all_sold)) // nullif(2 * abs(all_sold), 0))
        * 0.01)::DECIMAL(20, 2) AS quantity_pct,
    row_number() OVER (
        ORDER BY earned DESC NULLS LAST, sold DESC NULLS LAST, pizza_category NULLS FIRST, pizza_size NULLS FIRST
    )::INT AS position
FROM products
