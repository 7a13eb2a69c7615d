SELECT row_id,
    try_cast(regexp_replace(qty, '\D', '', 'g') AS BIGINT) AS qty_clean,
    try_cast(regexp_replace(unit_price, '[^\d.]', '', 'g') AS DECIMAL(18, 2)) AS unit_price_clean,
    try_cast(regexp_replace(total_amount, '[^\d.]', '', 'g') AS DECIMAL(18, 2)) AS total_amount_clean,
    try_cast(regexp_replace(discount_pct, '[^\d.]', '', 'g') AS DECIMAL(5, 2)) AS discount_pct_clean,
    try_cast(regexp_replace(net_amount, '[^\d.]', '', 'g') AS DECIMAL(18, 2)) AS net_amount_clean
FROM sales_transactions
