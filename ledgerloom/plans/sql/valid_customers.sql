SELECT *, upper(customer_id) AS customer_key FROM silver_customers WHERE record_status = 'VALID'
