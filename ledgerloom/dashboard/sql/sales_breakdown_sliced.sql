WITH members AS (
    SELECT min(branch) AS member, sum(net_amount)::DECIMAL(28, 2) AS total_net_sales, count(*) AS total_transactions
    FROM gold_fact_sales
    WHERE txn_date BETWEEN '2024-04-01' AND '2025-03-31' AND status = 'Completed'
    GROUP BY upper(branch)
)
SELECT *,
    total_net_sales / nullif(sum(total_net_sales) OVER (), 0) AS share,
    rank() OVER (ORDER BY total_net_sales DESC NULLS LAST) AS sales_rank
FROM members
