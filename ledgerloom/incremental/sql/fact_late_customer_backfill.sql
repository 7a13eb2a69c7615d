WITH early_firsts AS (
    SELECT clean.* FROM silver_customers AS clean JOIN customer_master USING (row_id)
    WHERE loaded_at < '2024-10-01'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY upper(clean.customer_id))
)
SELECT fact.*,
    [fact.customer_name, fact.city, fact.state, fact.risk_rating]
        IS DISTINCT FROM [early.customer_name, early.city, early.state, early.risk_rating] AS was_backfilled
FROM gold_fact_sales AS fact
LEFT JOIN early_firsts AS early
    ON upper(fact.customer_id) = upper(early.customer_id) AND early.customer_name IS NOT NULL
