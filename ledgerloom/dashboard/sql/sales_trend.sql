SELECT fiscal_year, fiscal_month_num, fiscal_quarter, month_year,
    sum(net_amount_clean)::DECIMAL(28, 2) AS total_net_sales,
    count(*) AS total_transactions,
    row_number() OVER (ORDER BY min(txn_date)) AS sort_order
FROM sales_with_calendar WHERE txn_date IS NOT NULL
GROUP BY fiscal_year, fiscal_month_num, fiscal_quarter, month_year
