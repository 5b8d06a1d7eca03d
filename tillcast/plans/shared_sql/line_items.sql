-- uses: read_lines
SELECT store_id, day_first, units, unnest(string_split(pizza_ingredients, ', ')) AS ingredient
FROM read_lines
