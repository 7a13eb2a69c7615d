SELECT upper(clean.customer_id) AS customer_key, clean.*, loaded_at
FROM silver_customers AS clean JOIN customer_master USING (row_id)
WHERE clean.customer_id IS NOT NULL AND clean.customer_name IS NOT NULL
