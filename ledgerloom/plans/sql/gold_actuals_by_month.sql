SELECT min(names.sales_rep_clean) AS sales_rep_clean,
    strftime(txn_date, '%b-%y') AS period,
    sum(net_amount)::DECIMAL(28, 2) AS actual_amount
FROM gold_fact_sales LEFT JOIN rep_names_resolved AS names USING (sales_rep)
GROUP BY upper(names.sales_rep_clean), period
HAVING period IS NOT NULL
