SELECT *, upper(customer_id) AS customer_key, upper(invoice_no) AS invoice_key
FROM silver_payments WHERE record_status = 'VALID' AND paid_on <= DATE '2025-03-31'
