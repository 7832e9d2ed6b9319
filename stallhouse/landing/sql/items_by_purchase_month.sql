SELECT * FROM raw_order_items JOIN purchase_months USING (order_id)
