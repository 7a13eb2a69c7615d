SELECT customer_key,
    if(customer_key IN (SELECT upper(customer_id) FROM silver_customers), 'rejected_in_master', 'never_captured')
        AS cause,
    count(*) AS transactions,
    coalesce(sum(net_amount_clean), 0)::DECIMAL(28, 2) AS net_sales,
    min(txn_date) AS first_date,
    max(txn_date) AS last_date
FROM valid_sales ANTI JOIN valid_customers USING (customer_key)
GROUP BY customer_key
