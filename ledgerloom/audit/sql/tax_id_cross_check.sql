WITH ids AS (
    SELECT transaction_id, customer_key,
        if(sale.is_valid_pan = 1, upper(sale.pan_raw), NULL) AS pan,
        if(sale.is_valid_gst = 1, upper(sale.gst_no_raw), NULL) AS gst,
        if(master.is_valid_pan = 1, upper(master.pan_raw), NULL) AS master_pan,
        if(master.is_valid_gst = 1, upper(master.gst_no_raw), NULL) AS master_gst
    FROM valid_sales AS sale LEFT JOIN valid_customers AS master USING (customer_key)
),
comparisons AS (
    SELECT transaction_id,
        unnest(['pan_not_in_gst', 'pan_differs_from_master', 'gst_differs_from_master']) AS finding,
        customer_key,
        unnest([pan, pan, gst]) AS sale_value,
        unnest([gst[3:12], master_pan, master_gst]) AS other_value
    FROM ids
)
SELECT * FROM comparisons WHERE sale_value <> other_value
