WITH compared AS (
    SELECT plan.*, coalesce(sold.actual_amount, 0)::DECIMAL(28, 2) AS actual_amount
    FROM gold_targets_long AS plan
    LEFT JOIN gold_actuals_by_month AS sold ON upper(sales_rep) = upper(sales_rep_clean) AND plan.period = sold.period
)
SELECT *,
    (actual_amount - target_amount)::DECIMAL(29, 2) AS variance_amount,
    -- Cutting off after the second decimal place cannot change the rounding to the first.
    round(((variance_amount * 1000000)::HUGEINT // nullif((target_amount::DECIMAL(28, 2) * 100)::HUGEINT, 0)) * 0.01, 1)
        ::DECIMAL(34, 1) AS variance_pct
FROM compared
