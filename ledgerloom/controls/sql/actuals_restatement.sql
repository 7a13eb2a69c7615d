WITH timed AS (
    SELECT region_clean, date_trunc('month', txn_date)::DATE AS month_start, net_amount_clean AS net, loaded_at,
        loaded_at >= month_start + INTERVAL 1 MONTH + INTERVAL 5 DAY AS is_late
    FROM valid_sales JOIN sales_transactions USING (row_id) WHERE txn_date IS NOT NULL
)
SELECT region_clean AS region, month_start,
    coalesce(sum(net) FILTER (NOT is_late), 0)::DECIMAL(28, 2) AS net_at_close,
    coalesce(sum(net) FILTER (is_late), 0)::DECIMAL(28, 2) AS late_net,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS restated_net,
    count(*) FILTER (is_late) AS late_transactions,
    max(loaded_at::DATE) FILTER (is_late) AS last_restated_on
FROM timed GROUP BY ALL
