SELECT transaction_id, lag(transaction_id) OVER alike AS earlier_transaction_id, customer_key, net_amount_clean,
    (txn_date - lag(txn_date) OVER alike)::INTEGER AS days_apart
FROM valid_sales
WHERE txn_date IS NOT NULL AND product_name IS NOT NULL AND net_amount_clean > 0
WINDOW alike AS (PARTITION BY customer_key, upper(product_name), net_amount_clean ORDER BY txn_date, row_id)
QUALIFY days_apart <= 3
