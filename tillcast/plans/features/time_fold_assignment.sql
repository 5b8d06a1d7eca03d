-- uses: fold_rows
SELECT fold, store_id, order_timestamp_hour, role FROM fold_rows
