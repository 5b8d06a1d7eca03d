-- uses: labelled_hours, leading_fences
SELECT store_id, order_timestamp_hour, total_quantity,
    if(total_quantity < lower_fence, 'low', 'high') AS direction,
    if(total_quantity < lower_fence, lower_fence, upper_fence) AS fence
FROM labelled_hours JOIN leading_fences USING (store_id)
WHERE store_index >= 4 * store_rows // 5 AND total_quantity NOT BETWEEN lower_fence AND upper_fence
