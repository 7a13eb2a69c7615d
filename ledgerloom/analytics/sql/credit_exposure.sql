WITH sold AS (SELECT customer_key, sum(net_amount_clean) AS net FROM valid_sales GROUP BY ALL)
SELECT risk_rating, kyc_status_clean, count(*) AS customers,
    coalesce(sum(credit_limit), 0)::DECIMAL(28, 2) AS total_limit,
    coalesce(sum(outstanding), 0)::DECIMAL(28, 2) AS total_outstanding,
    count(*) FILTER (outstanding > credit_limit) AS over_limit_customers,
    sum(greatest(outstanding - credit_limit, 0))::DECIMAL(28, 2) AS over_limit_amount,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_sales
FROM valid_customers LEFT JOIN sold USING (customer_key)
GROUP BY ALL
