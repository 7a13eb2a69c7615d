WITH points AS (
    SELECT row_id, sales_rep, actual_amount AS y, date_diff('month', DATE '2024-03-01', strptime(period, '%b-%y')) AS x
    FROM gold_sales_vs_target
)
SELECT row_id, sales_rep, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    greatest(intercept + 13 * slope, 0) AS projected_next
FROM points GROUP BY row_id, sales_rep
