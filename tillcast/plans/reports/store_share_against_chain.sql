-- uses: read_lines
WITH products AS (
    SELECT store_id, pizza_category, pizza_size, sum(revenue) AS income, sum(cents) AS own,
        sum(sum(cents)) OVER (PARTITION BY store_id) AS store,
        sum(sum(cents)) OVER (PARTITION BY pizza_category, pizza_size) AS product,
        sum(sum(cents)) OVER () AS total
    FROM read_lines
    GROUP BY store_id, pizza_category, pizza_size
)
SELECT
    store_id,
    pizza_category,
    pizza_size,
    income::DECIMAL(20, 2) AS revenue,
    (sign(own) * sign(store) * ((20000 * abs(own) + abs(store)) // nullif(2 * abs(store), 0))
        * 0.01)::DECIMAL(20, 2) AS store_pct,
    (sign(product) * sign(total) * ((20000 * abs(product) + abs(total)) // nullif(2 * abs(total), 0))
        * 0.01)::DECIMAL(20, 2) AS chain_pct,
    (store_pct - chain_pct)::DECIMAL(20, 2) AS gap_pct
FROM products
