WITH RECURSIVE reached(customer_key, hops, source) USING KEY (customer_key) AS (
    SELECT customer_key, 0, customer_key FROM valid_customers WHERE risk_rating = 'HIGH'
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(source)
    FROM reached JOIN customer_links USING (customer_key)
    WHERE neighbour NOT IN (SELECT customer_key FROM recurring.reached)
    GROUP BY neighbour
)
SELECT customer_key, risk_rating, hops, source AS nearest_high_risk_key
FROM reached JOIN valid_customers USING (customer_key)
