WITH sold AS (
    SELECT customer_key, coalesce(sum(net_amount_clean), 0)::DECIMAL(28, 2) AS net_sales FROM valid_sales GROUP BY ALL
)
SELECT *, row_number() OVER by_size AS sales_rank,
    (sum(net_sales) OVER by_size)::DECIMAL(28, 2) AS cumulative_net,
    sum(net_sales) OVER by_size / nullif(sum(net_sales) OVER (), 0) AS cumulative_share
FROM sold
WINDOW by_size AS (ORDER BY net_sales DESC, customer_key)
