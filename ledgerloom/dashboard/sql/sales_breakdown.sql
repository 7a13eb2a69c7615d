SELECT dimension, min(spelling) AS member,
    sum(net_amount)::DECIMAL(28, 2) AS total_net_sales, count(*) AS total_transactions
FROM gold_fact_sales
UNPIVOT INCLUDE NULLS (spelling FOR dimension IN (region, branch, product_category, sales_rep, risk_rating))
GROUP BY dimension, upper(spelling)
