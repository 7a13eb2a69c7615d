WITH RECURSIVE grouped(customer_key, group_key) USING KEY (customer_key) AS (
    SELECT customer_key, customer_key FROM valid_customers
    UNION ALL
    SELECT neighbour, min(offer.group_key)
    FROM grouped AS offer
    JOIN customer_links USING (customer_key)
    JOIN recurring.grouped AS held ON held.customer_key = neighbour AND offer.group_key < held.group_key
    GROUP BY neighbour
)
SELECT customer_key, group_key,
    count(*) OVER members AS group_size,
    coalesce(sum(outstanding) OVER members, 0)::DECIMAL(28, 2) AS group_outstanding
FROM grouped JOIN valid_customers USING (customer_key)
WINDOW members AS (PARTITION BY group_key)
