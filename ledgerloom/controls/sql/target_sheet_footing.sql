WITH months AS (
    SELECT row_id, coalesce(sum(target_amount), 0)::DECIMAL(28, 2) AS months_total,
        (count(*) - count(target_amount))::INTEGER AS missing_months
    FROM gold_targets_long GROUP BY row_id
)
SELECT row_id, sales_rep, annual_target, months_total, missing_months,
    (annual_target - months_total)::DECIMAL(28, 2) AS difference
FROM silver_targets JOIN months USING (row_id)
WHERE missing_months > 0 OR annual_target IS DISTINCT FROM months_total
