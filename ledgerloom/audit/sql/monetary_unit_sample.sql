WITH laid_out AS (
    SELECT row_id, transaction_id, net_amount_clean,
        sum(net_amount_clean) OVER (ORDER BY row_id) AS reach, sum(net_amount_clean) OVER () AS whole
    FROM valid_sales WHERE net_amount_clean > 0
)
SELECT row_id, transaction_id, net_amount_clean, reach::DECIMAL(28, 2) AS cumulative_net, count(*)::INTEGER AS hits
FROM laid_out
JOIN range(1, 201) AS points(k)
    ON (2 * k - 1) * whole > 400 * (reach - net_amount_clean) AND (2 * k - 1) * whole <= 400 * reach
GROUP BY ALL
