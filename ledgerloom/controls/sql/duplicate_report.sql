WITH records AS (
    SELECT 'Sales Transaction' AS source_type, upper(transaction_id) AS record_key, row_id, record_status,
        customer_id || invoice_no IS NOT NULL AS is_complete,
        row(*COLUMNS(* EXCLUDE (row_id, transaction_id, dup_rank, is_duplicate_txn, record_status)))::VARCHAR AS content
    FROM silver_sales
    UNION ALL
    SELECT 'Customer Record', upper(customer_id), row_id, record_status, customer_name IS NOT NULL,
        row(*COLUMNS(* EXCLUDE (row_id, customer_id, dup_rank, is_duplicate_customer, record_status)))::VARCHAR
    FROM silver_customers
)
SELECT source_type, record_key, count(*) AS copies, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(DISTINCT content) AS versions,
    bool_and(record_status = 'REJECT') AND bool_or(is_complete) AS is_lost
FROM records WHERE record_key IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
