WITH summed AS (
    SELECT row_id, period, compared.sales_rep, upper(region) AS region_key,
        (sum(coalesce(target_amount, 0)) OVER so_far)::DECIMAL(28, 2) AS ytd_target,
        (sum(actual_amount) OVER so_far)::DECIMAL(28, 2) AS ytd_actual
    FROM gold_sales_vs_target AS compared JOIN silver_targets USING (row_id)
    WINDOW so_far AS (PARTITION BY row_id ORDER BY strptime(period, '%b-%y'))
)
SELECT *, ytd_actual / nullif(ytd_target, 0) AS ytd_achievement,
    rank() OVER (PARTITION BY region_key, period ORDER BY ytd_actual DESC) AS region_rank
FROM summed
