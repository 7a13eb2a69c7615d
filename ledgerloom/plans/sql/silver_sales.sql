WITH texts AS (
    SELECT row_id,
        nullif(trim(COLUMNS('^(transaction_id|customer_id|customer_name|product_name|sales_rep|invoice_no)$'), ' '), '')
    FROM sales_transactions
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY upper(transaction_id) ORDER BY row_id) AS dup_rank FROM texts
)
SELECT row_id, transaction_id, txn_date, customer_id, customer_name, region_clean, branch_clean,
    product_category_clean, product_name, qty_clean, unit_price_clean, total_amount_clean, discount_pct_clean,
    net_amount_clean, payment_mode_clean, sales_rep, status_clean, invoice_no, gst_no_raw, pan_raw,
    is_valid_pan, is_valid_gst, dup_rank,
    (dup_rank > 1)::INTEGER AS is_duplicate_txn,
    if(dup_rank = 1 AND transaction_id || customer_id || invoice_no IS NOT NULL, 'VALID', 'REJECT') AS record_status
FROM numbered
JOIN sales_dates_parsed USING (row_id)
JOIN sales_amounts_parsed USING (row_id)
JOIN sales_labels_standardised USING (row_id)
JOIN (FROM tax_id_flags WHERE source_type = 'Sales Transaction') USING (row_id)
