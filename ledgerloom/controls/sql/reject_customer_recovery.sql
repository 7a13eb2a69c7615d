SELECT sale.row_id, transaction_id, net_amount_clean,
    count(customer_key) AS candidates,
    if(count(customer_key) = 1, any_value(customer_key), NULL) AS proposed_customer_key
FROM silver_sales_rejects AS sale
LEFT JOIN valid_customers AS master
    ON upper(sale.pan_raw) = upper(master.pan_raw) AND sale.is_valid_pan = 1 AND master.is_valid_pan = 1
WHERE reject_reasons = ['missing_customer_id']
GROUP BY ALL
