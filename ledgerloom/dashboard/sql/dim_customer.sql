WITH ids AS (
    SELECT upper(customer_id) AS customer_key FROM silver_sales UNION SELECT upper(customer_id) FROM silver_customers
),
sold AS (SELECT customer_key, count(*) AS n, sum(net_amount_clean) AS net FROM valid_sales GROUP BY ALL),
flagged AS (
    SELECT upper(customer_id) AS customer_key,
        count(*) FILTER (source_type = 'Sales Transaction') AS on_sales,
        count(*) FILTER (source_type = 'Customer Record') AS on_records
    FROM gold_compliance_exceptions GROUP BY ALL
)
SELECT customer_key,
    CASE
        WHEN record_status = 'VALID' THEN 'mastered'
        WHEN customer_key IN (SELECT upper(customer_id) FROM silver_customers) THEN 'rejected_in_master'
        ELSE 'never_captured'
    END AS master_status,
    customer_name, city, state, risk_rating, kyc_status_clean,
    coalesce(n, 0) AS transactions,
    coalesce(net, 0)::DECIMAL(28, 2) AS net_sales,
    coalesce(on_sales, 0) AS sales_exceptions,
    coalesce(on_records, 0) AS customer_exceptions
FROM ids
LEFT JOIN valid_customers USING (customer_key)
LEFT JOIN sold USING (customer_key)
LEFT JOIN flagged USING (customer_key)
WHERE customer_key IS NOT NULL
