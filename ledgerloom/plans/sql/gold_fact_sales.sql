SELECT transaction_id, txn_date, valid_sales.customer_id, valid_customers.customer_name, city, state, risk_rating,
    COLUMNS('^(region|branch|product_category)_clean$') AS '\1',
    product_name,
    COLUMNS('^(qty|unit_price|total_amount|discount_pct|net_amount|payment_mode)_clean$') AS '\1',
    sales_rep,
    status_clean AS status
FROM valid_sales LEFT JOIN valid_customers USING (customer_key)
