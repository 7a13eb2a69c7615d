WITH signed AS (
    SELECT status_clean, net_amount_clean AS size,
        regexp_matches(regexp_extract(net_amount, '^\D*'), '[-(]') AS is_minus
    FROM valid_sales JOIN sales_transactions USING (row_id) WHERE net_amount_clean IS NOT NULL
)
SELECT status_clean AS status, count(*) AS transactions, count(*) FILTER (is_minus) AS negative_rows,
    sum(size)::DECIMAL(28, 2) AS reported_net,
    sum(if(is_minus, -size, size))::DECIMAL(28, 2) AS signed_net,
    (2 * sum(if(is_minus, size, 0)))::DECIMAL(28, 2) AS overstatement
FROM signed GROUP BY ALL
