WITH tests AS (
    SELECT transaction_id, 'total' AS test_name, qty_clean * unit_price_clean::DECIMAL(38, 2) AS expected,
        total_amount_clean AS reported
    FROM valid_sales
    UNION ALL
    SELECT transaction_id, 'net', round(total_amount_clean::DECIMAL(30, 2) * (100 - discount_pct_clean) * 0.01, 2),
        net_amount_clean
    FROM valid_sales
)
SELECT *, reported - expected AS difference FROM tests WHERE abs(difference) > 0.01
