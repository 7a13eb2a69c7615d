SELECT upper(product_name) AS product_key, * EXCLUDE (row_id, product_name)
FROM silver_pricing
QUALIFY row_id = min(row_id) OVER (PARTITION BY upper(product_name))
