-- uses: checked_records
SELECT file_id, store_id, header_ok,
    count(*) FILTER (line_no > 1 AND reason IS NULL) AS accepted,
    count(*) FILTER (line_no > 1 AND reason IS NOT NULL) AS rejected
FROM checked_records
GROUP BY ALL
