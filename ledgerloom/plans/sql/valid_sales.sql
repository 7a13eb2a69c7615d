SELECT *, upper(customer_id) AS customer_key, is_valid_pan + is_valid_gst < 2 AS is_flagged
FROM silver_sales WHERE record_status = 'VALID'
