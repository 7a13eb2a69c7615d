WITH labelled AS (
    SELECT coalesce(region_clean, 'Unknown') AS area, fiscal_year AS year, fiscal_quarter AS quarter, customer_key
    FROM sales_with_calendar WHERE txn_date IS NOT NULL
)
SELECT coalesce(area, 'ALL') AS region, coalesce(year, 'ALL') AS fiscal_year,
    coalesce(quarter, 'ALL') AS fiscal_quarter,
    count(*) AS transactions, count(DISTINCT customer_key) AS active_customers
FROM labelled GROUP BY ROLLUP (area), ROLLUP (year, quarter) HAVING count(*) > 0
