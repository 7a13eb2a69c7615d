WITH faults AS (
    SELECT loaded_at::DATE AS load_date,
        unnest(['undated', 'tax_exception', 'rejected']) AS fault,
        unnest([txn_date IS NULL, is_valid_pan + is_valid_gst < 2, record_status = 'REJECT']) AS is_faulty
    FROM silver_sales JOIN sales_transactions USING (row_id)
),
daily AS (
    SELECT load_date, fault, count(*) AS row_count, count(*) FILTER (is_faulty) AS faulty_rows FROM faults GROUP BY ALL
),
based AS (
    SELECT today.*, sum(past.faulty_rows) / sum(past.row_count) AS baseline_rate
    FROM daily AS today
    LEFT JOIN daily AS past ON past.fault = today.fault AND today.load_date - past.load_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *,
    (faulty_rows / row_count - baseline_rate) / nullif(sqrt(baseline_rate * (1 - baseline_rate) / row_count), 0)
        AS z_score
FROM based
