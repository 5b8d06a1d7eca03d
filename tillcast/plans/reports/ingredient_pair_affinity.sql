-- uses: read_lines
WITH recipes AS (
    SELECT row_number() OVER () AS recipe, pizza_ingredients, sum(units) AS units
    FROM read_lines
    WHERE units > 0 AND pizza_ingredients IS NOT NULL
    GROUP BY pizza_ingredients
),
items AS MATERIALIZED (
    SELECT recipe, units, unnest(list_distinct(string_split(pizza_ingredients, ', '))) AS item FROM recipes
),
totalled AS (SELECT *, sum(units) OVER (PARTITION BY item)::BIGINT AS item_units FROM items)
SELECT a.item AS ingredient_a, b.item AS ingredient_b, sum(a.units)::BIGINT AS pair_units,
    a.item_units AS a_units, b.item_units AS b_units,
    pair_units::DOUBLE * (SELECT sum(units) FROM recipes) / a_units / b_units AS lift
FROM totalled a
JOIN totalled b ON a.recipe = b.recipe AND a.item < b.item
GROUP BY a.item, b.item, a.item_units, b.item_units
