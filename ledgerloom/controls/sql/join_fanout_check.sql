SELECT customer_key,
    count(DISTINCT sale.row_id) AS transactions,
    count(DISTINCT master.row_id) AS master_rows,
    count(*) AS joined_rows,
    count(*) FILTER (master.dup_rank > 1) AS extra_rows,
    coalesce(sum(net_amount_clean) FILTER (master.dup_rank > 1), 0)::DECIMAL(38, 2) AS overstated_net
FROM valid_sales AS sale JOIN silver_customers AS master ON customer_key = upper(master.customer_id)
GROUP BY customer_key HAVING master_rows > 1
