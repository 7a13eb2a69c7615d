SELECT risk_rating, source_type, exception_reason,
    count(*) AS exceptions, count(DISTINCT upper(found.customer_id)) AS customers
FROM gold_compliance_exceptions AS found LEFT JOIN valid_customers ON upper(found.customer_id) = customer_key
GROUP BY ALL
