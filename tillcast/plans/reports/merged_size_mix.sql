-- uses: read_lines
WITH slices AS (
    SELECT if(pizza_size IN ('XL', 'XXL'), 'XL + XXL', pizza_size) AS slice,
        sum(units) AS sold, sum(sum(units)) OVER () AS all_sold
    FROM read_lines
    WHERE pizza_size IN ('S', 'M', 'L', 'XL', 'XXL')
    GROUP BY slice
)
SELECT
    slice AS pizza_size,
    sold::BIGINT AS quantity,
    (sign(sold) * sign(all_sold) * ((2000 * abs(sold) + abs(all_sold)) // nullif(2 * abs(all_sold), 0))
        * 0.1)::DECIMAL(20, 1) AS share_pct
FROM slices
