WITH plans AS (SELECT region, target_amount FROM gold_targets_long JOIN silver_targets USING (row_id)),
means AS (
    SELECT line AS region,
        (SELECT avg(target_amount) FROM plans WHERE line = 'ALL' OR upper(plans.region) = upper(line)) AS avg_target,
        (SELECT avg(net_amount) FROM gold_fact_sales AS fact WHERE line IN ('ALL', fact.region)) AS avg_transaction
    FROM (VALUES ('North'), ('South'), ('East'), ('West'), ('Central'), ('ALL')) AS lines(line)
)
SELECT *, avg_transaction / nullif(avg_target, 0) AS scale_ratio FROM means
