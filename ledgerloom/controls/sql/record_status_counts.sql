WITH records AS (
    SELECT 'Sales Transaction' AS source_type, reject_reasons, clean.record_status,
        clean.is_valid_pan + clean.is_valid_gst AS good_ids
    FROM silver_sales AS clean LEFT JOIN silver_sales_rejects USING (row_id)
    UNION ALL
    SELECT 'Customer Record', reject_reasons, clean.record_status, clean.is_valid_pan + clean.is_valid_gst
    FROM silver_customers AS clean LEFT JOIN silver_customer_rejects USING (row_id)
)
SELECT source_type, coalesce(array_to_string(reject_reasons, '+'), 'none') AS reasons, record_status,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_type) AS share,
    count(*) FILTER (good_ids < 2) AS with_exception
FROM records
GROUP BY source_type, reasons, record_status
