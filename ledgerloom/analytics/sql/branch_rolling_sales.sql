WITH days AS (SELECT DISTINCT branch_clean AS branch, txn_date AS day FROM valid_sales WHERE txn_date IS NOT NULL),
spans AS (SELECT *, day - unnest(range(30))::INTEGER AS earlier FROM days)
SELECT branch, day AS txn_date,
    coalesce(sum(net_amount_clean) FILTER (earlier = day), 0)::DECIMAL(28, 2) AS net_sales,
    count(*) AS transactions_30d,
    coalesce(sum(net_amount_clean), 0)::DECIMAL(28, 2) AS net_sales_30d,
    count(DISTINCT customer_key) AS customers_30d
FROM spans JOIN valid_sales AS sale ON branch IS NOT DISTINCT FROM branch_clean AND sale.txn_date = earlier
GROUP BY branch, day
