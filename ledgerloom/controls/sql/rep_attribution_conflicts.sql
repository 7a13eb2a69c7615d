SELECT upper(sales_rep) AS named_rep_key, sales_rep_clean AS credited_rep,
    count(*) AS transactions, coalesce(sum(net_amount_clean), 0)::DECIMAL(28, 2) AS net_sales
FROM valid_sales JOIN rep_names_resolved USING (sales_rep)
WHERE upper(sales_rep) <> upper(sales_rep_clean) AND upper(sales_rep) IN (SELECT upper(sales_rep) FROM silver_targets)
GROUP BY ALL
