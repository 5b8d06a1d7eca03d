-- uses: read_lines
WITH checked AS (
    SELECT *,
        CASE
            WHEN order_date IS NULL THEN 'missing_date'
            WHEN day_first IS NULL THEN 'bad_date'
            WHEN order_time IS NULL THEN 'missing_time'
            WHEN time_of_day IS NULL THEN 'bad_time'
            ELSE 'kept'
        END AS fate
    FROM read_lines
)
SELECT coalesce(fate, 'all') AS outcome, count(*) AS line_count, sum(units)::BIGINT AS quantity,
    sum(revenue)::DECIMAL(20, 2) AS revenue
FROM checked
GROUP BY ROLLUP (fate)
