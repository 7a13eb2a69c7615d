SELECT *,
    list_where(
        ['missing_customer_id', 'missing_customer_name', 'duplicate'],
        [customer_id IS NULL, customer_name IS NULL, dup_rank > 1]
    ) AS reject_reasons
FROM silver_customers WHERE record_status <> 'VALID'
