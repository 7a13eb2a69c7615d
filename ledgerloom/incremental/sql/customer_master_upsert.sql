SELECT customer_key, row_id, loaded_at, customer_name, risk_rating, kyc_status_clean, credit_limit, outstanding,
    min(loaded_at) OVER records AS first_loaded_at, count(*) OVER records AS records_seen
FROM usable_customer_records
WINDOW records AS (PARTITION BY customer_key)
QUALIFY row_number() OVER (records ORDER BY loaded_at DESC, row_id DESC) = 1
