WITH judged AS (
    SELECT date_trunc('month', txn_date)::DATE AS month_start, risk_rating, net_amount_clean,
        kyc_status_clean IS DISTINCT FROM 'Completed' AS is_unchecked
    FROM sales_risk_as_of JOIN valid_sales USING (transaction_id, txn_date)
)
SELECT month_start, risk_rating, count(*) AS transactions,
    count(*) FILTER (is_unchecked) AS unchecked_transactions,
    coalesce(sum(net_amount_clean) FILTER (is_unchecked), 0)::DECIMAL(28, 2) AS unchecked_net_sales
FROM judged GROUP BY ALL
