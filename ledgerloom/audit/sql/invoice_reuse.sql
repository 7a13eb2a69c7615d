SELECT upper(invoice_no) AS invoice_key, count(*) AS transactions, count(DISTINCT customer_key) AS customers,
    coalesce(sum(net_amount_clean), 0)::DECIMAL(28, 2) AS net_sales,
    min(txn_date) AS first_date, max(txn_date) AS last_date
FROM valid_sales GROUP BY ALL HAVING count(*) > 1
