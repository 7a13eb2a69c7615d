WITH due AS (
    SELECT row_id, upper(trim(customer_id, ' ')) AS customer_key, loaded_at + INTERVAL 7 DAY AS deadline
    FROM sales_transactions
)
SELECT * FROM due
WHERE customer_key <> ''
    AND NOT EXISTS (FROM customer_master WHERE upper(trim(customer_id, ' ')) = customer_key AND loaded_at <= deadline)
