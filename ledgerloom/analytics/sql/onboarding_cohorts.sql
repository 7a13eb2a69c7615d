WITH members AS (
    SELECT customer_key, date_trunc('month', onboarding_date_clean)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM valid_customers WHERE onboarding_date_clean IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, txn_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_key) AS active_customers,
    count(DISTINCT customer_key) / cohort_size AS active_share,
    coalesce(sum(net_amount_clean), 0)::DECIMAL(28, 2) AS net_sales
FROM members JOIN valid_sales USING (customer_key) WHERE txn_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
