-- uses: read_lines
SELECT month(month_first)::INT AS month, strftime(month_first, '%b') AS month_name, pizza_size,
    sum(TRY_CAST(trunc(quantity) AS INT))::BIGINT AS quantity
FROM read_lines
WHERE month_first IS NOT NULL AND time_of_day IS NOT NULL
GROUP BY ALL
