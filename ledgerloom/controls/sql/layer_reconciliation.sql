WITH checks(check_name, above, below) AS (
    VALUES
        ('sales_rows', (SELECT count(*) FROM sales_transactions),
            (SELECT count(*) FROM valid_sales) + (SELECT count(*) FROM silver_sales_rejects)),
        ('customer_rows', (SELECT count(*) FROM customer_master),
            (SELECT count(*) FROM valid_customers) + (SELECT count(*) FROM silver_customer_rejects)),
        ('target_rows', (SELECT count(*) FROM monthly_targets), (SELECT count(*) FROM silver_targets)),
        ('pricing_rows', (SELECT count(*) FROM product_pricing), (SELECT count(*) FROM silver_pricing)),
        ('fact_rows', (SELECT count(*) FROM valid_sales), (SELECT count(*) FROM gold_fact_sales)),
        ('fact_net', (SELECT sum(net_amount_clean) FROM valid_sales), (SELECT sum(net_amount) FROM gold_fact_sales)),
        ('actuals_net', (SELECT sum(net_amount) FILTER (txn_date IS NOT NULL) FROM gold_fact_sales),
            (SELECT sum(actual_amount) FROM gold_actuals_by_month)),
        ('target_months', (SELECT 12 * count(*) FROM silver_targets), (SELECT count(*) FROM gold_sales_vs_target)),
        ('exception_rows', (SELECT count(*) FROM tax_id_flags WHERE is_valid_pan * is_valid_gst = 0),
            (SELECT count(*) FROM gold_compliance_exceptions))
)
SELECT check_name,
    coalesce(above, 0)::DECIMAL(28, 2) AS upstream,
    coalesce(below, 0)::DECIMAL(28, 2) AS downstream,
    upstream = downstream AS is_balanced
FROM checks
