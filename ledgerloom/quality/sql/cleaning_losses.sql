WITH lost AS (
    SELECT 'sales_transactions' AS table_name,
        unnest(['sale_date', 'region', 'product_category', 'status', 'qty', 'unit_price', 'total_amount',
            'discount_pct', 'net_amount']) AS column_name,
        unnest([sale_date, region, product_category, status, qty, unit_price, total_amount, discount_pct,
            net_amount]) AS value,
        unnest([txn_date IS NULL, region_clean IS NULL, product_category_clean IS NULL, status_clean IS NULL,
            qty_clean IS NULL, unit_price_clean IS NULL, total_amount_clean IS NULL, discount_pct_clean IS NULL,
            net_amount_clean IS NULL]) AS is_gone
    FROM sales_transactions JOIN silver_sales USING (row_id)
    UNION ALL
    SELECT 'customer_master',
        unnest(['phone', 'pin_code', 'credit_limit', 'outstanding', 'onboarding_date', 'kyc_status']),
        unnest([phone, pin_code, raw.credit_limit, raw.outstanding, onboarding_date, kyc_status]),
        unnest([phone_clean IS NULL, pin_code_clean IS NULL, clean.credit_limit IS NULL, clean.outstanding IS NULL,
            onboarding_date_clean IS NULL, kyc_status_clean IS NULL])
    FROM customer_master AS raw JOIN silver_customers AS clean USING (row_id)
)
SELECT table_name, column_name, translate(value, '012345678', '999999999') AS shape,
    count(*) AS lost_values, min(value) AS example
FROM lost WHERE is_gone AND trim(value, ' ') <> ''
GROUP BY ALL
