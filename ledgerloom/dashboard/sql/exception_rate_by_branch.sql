SELECT branch_clean AS branch, fiscal_year,
    count(*) AS transactions,
    count(*) FILTER (is_flagged) AS exception_transactions,
    avg(is_flagged::INTEGER) AS exception_rate,
    coalesce(sum(net_amount_clean) FILTER (is_flagged), 0)::DECIMAL(28, 2) AS exception_net_sales
FROM sales_with_calendar
GROUP BY ALL
