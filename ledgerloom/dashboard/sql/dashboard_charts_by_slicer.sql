WITH by_period AS (
    SELECT *, strftime(txn_date, '%Y-%m') AS trend,
        unnest([['ALL', 'ALL', 'ALL'], [fiscal_year, 'ALL', 'ALL'], [fiscal_year, fiscal_quarter, 'ALL'],
            [fiscal_year, fiscal_quarter, month_year]]) AS period
    FROM gold_fact_sales LEFT JOIN dim_date ON txn_date = calendar_date
),
selected AS (
    SELECT period, unnest(['ALL', coalesce(status, 'Unknown')]) AS chosen_status, chart, spelling, net_amount
    FROM by_period
    UNPIVOT INCLUDE NULLS (spelling FOR chart IN (region, branch, product_category, sales_rep, risk_rating, trend))
    WHERE period[1] IS NOT NULL AND (chart <> 'trend' OR spelling IS NOT NULL)
),
summed AS (
    SELECT period, chosen_status, chart, min(spelling) AS member,
        sum(net_amount)::DECIMAL(28, 2) AS total_net_sales, count(*) AS total_transactions
    FROM selected GROUP BY period, chosen_status, chart, upper(spelling)
)
SELECT period[1] AS fiscal_year, period[2] AS fiscal_quarter, period[3] AS month_year, chosen_status AS status,
    chart, member, total_net_sales, total_transactions,
    if(chart = 'trend', rank() OVER (shown ORDER BY member),
        rank() OVER (shown ORDER BY total_net_sales DESC NULLS LAST)) AS sort_order
FROM summed WINDOW shown AS (PARTITION BY period, chosen_status, chart)
