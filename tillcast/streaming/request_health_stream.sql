-- uses: checked_requests
SELECT
    date_trunc('hour', received_at) AS received_hour,
    count(*) AS calls,
    count(error) AS rejected,
    count(*) FILTER (
        error IS NULL AND NOT (
            hour BETWEEN 0 AND 23 AND hour = floor(hour)
            AND day_of_week BETWEEN 1 AND 7 AND day_of_week = floor(day_of_week)
            AND month BETWEEN 1 AND 12 AND month = floor(month)
        )
    ) AS off_calendar
FROM checked_requests
GROUP BY received_hour
