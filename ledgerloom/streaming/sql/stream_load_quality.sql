WITH windowed AS (
    SELECT clean.*, loaded_at::DATE AS load_date, loaded_at::DATE - unnest(range(7))::INTEGER AS window_start
    FROM silver_sales AS clean JOIN sales_transactions USING (row_id)
)
SELECT window_start, region_clean AS region, count(*) AS row_count,
    count(*) - count(transaction_id || customer_id || invoice_no) AS incomplete_rows,
    count(*) - count(txn_date) AS undated_rows,
    count(*) FILTER (is_valid_pan + is_valid_gst < 2) AS exception_rows,
    count(*) FILTER (load_date - txn_date > 7) AS late_rows
FROM windowed GROUP BY ALL
