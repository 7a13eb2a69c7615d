SELECT region, fiscal_year,
    row_number() OVER (PARTITION BY region, fiscal_year ORDER BY sum(net_amount) DESC, upper(customer_id))
        AS sales_rank,
    upper(customer_id) AS customer_key, customer_name, risk_rating,
    count(*) AS transactions, sum(net_amount)::DECIMAL(28, 2) AS net_sales
FROM gold_fact_sales JOIN dim_date ON txn_date = calendar_date
WHERE region IS NOT NULL AND net_amount IS NOT NULL
GROUP BY region, fiscal_year, upper(customer_id), customer_name, risk_rating
QUALIFY sales_rank <= 10
