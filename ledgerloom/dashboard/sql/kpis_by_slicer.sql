WITH by_period AS (
    SELECT *,
        unnest([['ALL', 'ALL', 'ALL'], [fiscal_year, 'ALL', 'ALL'], [fiscal_year, fiscal_quarter, 'ALL'],
            [fiscal_year, fiscal_quarter, month_year]]) AS period
    FROM sales_with_calendar
),
selected AS (
    SELECT period, unnest(['ALL', coalesce(status_clean, 'Unknown')]) AS status, net_amount_clean, is_flagged
    FROM by_period WHERE period[1] IS NOT NULL
)
SELECT period[1] AS fiscal_year, period[2] AS fiscal_quarter, period[3] AS month_year, status,
    sum(net_amount_clean)::DECIMAL(28, 2) AS total_net_sales,
    count(*) AS total_transactions,
    (SELECT total_target FROM dashboard_kpis) AS total_target,
    (SELECT sales_exceptions FROM dashboard_kpis) / count(*) AS pct_sales_with_exception,
    avg(is_flagged::INTEGER) AS pct_valid_sales_with_exception
FROM selected
GROUP BY period, status
