-- uses: read_lines
SELECT * FROM read_lines WHERE sale_time IS NOT NULL
