SELECT column_name, nullif(upper(trim(value, ' ')), '') AS key_value, count(*) AS estimated_rows
FROM sales_transactions
UNPIVOT INCLUDE NULLS (value FOR column_name IN (transaction_id, customer_id, invoice_no, pan, gst_no))
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM sales_transactions)
