WITH cells AS (
    SELECT upper(transaction_id) AS transaction_key, row_id, record_status,
        row_id = max(row_id) OVER (PARTITION BY upper(transaction_id)) AS is_last,
        unnest(['txn_date', 'customer_id', 'region', 'branch', 'product_category', 'net_amount', 'sales_rep', 'status'])
            AS column_name,
        unnest([txn_date::VARCHAR, customer_id, region_clean, branch_clean, product_category_clean,
            net_amount_clean::VARCHAR, sales_rep, status_clean]) AS cell
    FROM silver_sales
)
SELECT transaction_key, resent.row_id AS last_row_id, column_name,
    kept.cell AS reported_value, resent.cell AS corrected_value
FROM cells AS kept JOIN cells AS resent USING (transaction_key, column_name)
WHERE kept.record_status = 'VALID' AND resent.is_last AND upper(kept.cell) IS DISTINCT FROM upper(resent.cell)
