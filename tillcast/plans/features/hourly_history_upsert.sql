-- uses: store_hours
SELECT fresh.*, if(old.store_id IS NULL, 'inserted', 'replaced') AS action
FROM store_hours AS fresh
LEFT JOIN hourly_history AS old USING (store_id, order_timestamp_hour)
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM hourly_history ANTI JOIN store_hours USING (store_id, order_timestamp_hour)
