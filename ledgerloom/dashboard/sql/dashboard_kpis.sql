WITH totals AS (
    SELECT
        (SELECT sum(net_amount)::DECIMAL(28, 2) FROM gold_fact_sales) AS total_net_sales,
        (SELECT count(*) FROM gold_fact_sales) AS total_transactions,
        (SELECT sum(target_amount)::DECIMAL(28, 2) FROM gold_sales_vs_target) AS total_target,
        (SELECT sum(actual_amount)::DECIMAL(28, 2) FROM gold_sales_vs_target) AS total_actual,
        (SELECT count(*) FROM gold_compliance_exceptions WHERE source_type LIKE 'Sales%') AS sales_exceptions,
        (SELECT count(*) FROM gold_compliance_exceptions) AS total_exceptions,
        (SELECT count(*) FROM valid_sales WHERE is_flagged) AS flagged
)
SELECT total_net_sales, total_transactions, total_target, total_actual,
    total_actual / nullif(total_target, 0) AS target_achievement,
    sales_exceptions, total_exceptions,
    sales_exceptions / nullif(total_transactions, 0) AS pct_sales_with_exception,
    flagged / nullif(total_transactions, 0) AS pct_valid_sales_with_exception
FROM totals
