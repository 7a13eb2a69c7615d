WITH measured(table_name, row_count, control_total) AS (
    SELECT 'silver_sales', count(*), coalesce(sum(net_amount_clean), 0) FROM silver_sales
    UNION ALL SELECT 'silver_sales_rejects', count(*), coalesce(sum(net_amount_clean), 0) FROM silver_sales_rejects
    UNION ALL SELECT 'silver_customers', count(*), coalesce(sum(outstanding), 0) FROM silver_customers
    UNION ALL SELECT 'silver_customer_rejects', count(*), coalesce(sum(outstanding), 0) FROM silver_customer_rejects
    UNION ALL SELECT 'silver_targets', count(*), coalesce(sum(annual_target), 0) FROM silver_targets
    UNION ALL SELECT 'silver_pricing', count(*), coalesce(sum(base_price), 0) FROM silver_pricing
    UNION ALL SELECT 'gold_fact_sales', count(*), coalesce(sum(net_amount), 0) FROM gold_fact_sales
    UNION ALL SELECT 'gold_actuals_by_month', count(*), coalesce(sum(actual_amount), 0) FROM gold_actuals_by_month
    UNION ALL SELECT 'gold_targets_long', count(*), coalesce(sum(target_amount), 0) FROM gold_targets_long
    UNION ALL SELECT 'gold_sales_vs_target', count(*), coalesce(sum(actual_amount), 0) FROM gold_sales_vs_target
    UNION ALL SELECT 'gold_compliance_exceptions', count(*), NULL FROM gold_compliance_exceptions
)
SELECT table_name, row_count, control_total::DECIMAL(28, 2) AS control_total FROM measured
