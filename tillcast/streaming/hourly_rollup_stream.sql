-- uses: store_hours
SELECT * FROM store_hours
