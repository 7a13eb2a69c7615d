WITH ids AS (
    SELECT 'Sales Transaction' AS source_type, row_id, transaction_id AS record_id, customer_id FROM silver_sales
    UNION ALL
    SELECT 'Customer Record', row_id, customer_id, customer_id FROM silver_customers
)
SELECT ids.*, pan_raw, gst_no_raw,
    'Invalid ' || array_to_string(list_where(['PAN', 'GST'], [is_valid_pan = 0, is_valid_gst = 0]), ' and ')
        AS exception_reason
FROM ids JOIN tax_id_flags USING (source_type, row_id)
WHERE is_valid_pan + is_valid_gst < 2
