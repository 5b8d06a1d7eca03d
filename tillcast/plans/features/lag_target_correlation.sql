-- uses: lagged_hours
WITH wide AS (
    SELECT total_quantity::DOUBLE AS y, COLUMNS('^(hour|month|day_of_week|lag_.*)$')::DOUBLE FROM lagged_hours
    -- A row of nulls keeps every feature listed when there are no hours.
    UNION ALL BY NAME
    SELECT NULL::DOUBLE AS y
)
SELECT feature, count(x) AS row_count, avg(x) AS mean,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (y))))
GROUP BY feature
