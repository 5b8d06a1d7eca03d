-- uses: checked_records
SELECT file_id, line_no, store_id, reason, line AS record_text
FROM checked_records
WHERE line_no > 1 AND reason IS NOT NULL
