WITH sorted AS (
    SELECT transaction_id, net_amount, sales_rep_clean,
        CASE
            WHEN txn_date IS NULL THEN 'undated'
            WHEN strftime(txn_date, '%y%m') NOT BETWEEN '2404' AND '2503' THEN 'outside_target_months'
            WHEN is_matched THEN 'matched'
            ELSE 'rep_without_target'
        END AS line_name
    FROM gold_fact_sales LEFT JOIN rep_names_resolved USING (sales_rep)
),
relisted AS (
    SELECT upper(sales_rep) AS name FROM silver_targets
    QUALIFY row_id > min(row_id) OVER (PARTITION BY upper(sales_rep))
),
entries AS (
    SELECT line_name, transaction_id, net_amount FROM sorted
    UNION ALL
    SELECT 'total_net_sales', transaction_id, net_amount FROM sorted
    UNION ALL
    SELECT 'counted_again', transaction_id, net_amount
    FROM sorted JOIN relisted ON name = upper(sales_rep_clean) WHERE line_name = 'matched'
    UNION ALL
    SELECT unnest(['total_net_sales', 'undated', 'outside_target_months', 'rep_without_target', 'matched',
        'counted_again']), NULL, NULL
)
SELECT line_name, count(transaction_id) AS transactions, coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS amount
FROM entries GROUP BY ALL
