SELECT *,
    list_where(
        ['missing_transaction_id', 'missing_customer_id', 'missing_invoice_no', 'duplicate'],
        [transaction_id IS NULL, customer_id IS NULL, invoice_no IS NULL, dup_rank > 1]
    ) AS reject_reasons
FROM silver_sales WHERE record_status <> 'VALID'
