SELECT upper(sales_rep_clean) AS rep_key, date_trunc('month', txn_date)::DATE AS month_start,
    count(*) AS transactions,
    sum(net_amount_clean)::DECIMAL(28, 2) AS net_sales,
    round(sum(net_amount_clean::DECIMAL(28, 2) * coalesce(commission_pct, 0)) * 0.01, 2)::DECIMAL(28, 2)
        AS commission_amount,
    round(sum(net_amount_clean::DECIMAL(28, 2) * coalesce(gst_rate_pct, 0)) * 0.01, 2)::DECIMAL(28, 2) AS gst_amount,
    count(*) - count(commission_pct) AS unrated_transactions
FROM valid_sales
LEFT JOIN rep_names_resolved USING (sales_rep)
LEFT JOIN price_list ON upper(product_name) = product_key
WHERE status_clean = 'Completed' AND txn_date IS NOT NULL AND net_amount_clean IS NOT NULL
GROUP BY ALL
