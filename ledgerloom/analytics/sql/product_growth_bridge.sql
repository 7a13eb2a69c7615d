WITH years AS (
    SELECT upper(product_name) AS product_key,
        count(*) FILTER (fiscal_year = 'FY2024') AS base_transactions,
        coalesce(sum(net_amount_clean) FILTER (fiscal_year = 'FY2024'), 0)::DECIMAL(28, 2) AS base_net_sales,
        count(*) FILTER (fiscal_year = 'FY2025') AS transactions,
        coalesce(sum(net_amount_clean) FILTER (fiscal_year = 'FY2025'), 0)::DECIMAL(28, 2) AS net_sales
    FROM sales_with_calendar
    WHERE fiscal_year IN ('FY2024', 'FY2025') AND net_amount_clean IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    if(base_transactions = 0, net_sales, base_net_sales / base_transactions * (transactions - base_transactions))
        AS volume_effect,
    net_sales - base_net_sales - volume_effect AS ticket_effect
FROM years
