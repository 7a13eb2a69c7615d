WITH ids AS (
    SELECT 'Sales Transaction' AS source_type, row_id, pan, gst_no FROM sales_transactions
    UNION ALL
    SELECT 'Customer Record', row_id, pan, gst_no FROM customer_master
)
SELECT source_type, row_id,
    nullif(trim(pan, ' '), '') AS pan_raw,
    nullif(trim(gst_no, ' '), '') AS gst_no_raw,
    (regexp_full_match(pan_raw, '[[:alpha:]]{5}\d{4}[[:alpha:]]') IS TRUE)::INTEGER AS is_valid_pan,
    (regexp_full_match(gst_no_raw, '\d\d[[:alpha:]]{5}\d{4}[[:alpha:]][[:alnum:]][Zz][[:alnum:]]') IS TRUE)::INTEGER
        AS is_valid_gst
FROM ids
