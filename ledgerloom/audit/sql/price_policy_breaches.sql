WITH priced AS (
    SELECT * FROM valid_sales LEFT JOIN price_list ON upper(product_name) = product_key WHERE product_name IS NOT NULL
)
SELECT transaction_id, 'qty_below_min' AS breach, product_name,
    qty_clean::DECIMAL(21, 2) AS sale_value, min_qty::DECIMAL(21, 2) AS limit_value
FROM priced WHERE qty_clean < min_qty
UNION ALL
SELECT transaction_id, 'discount_above_max', product_name, discount_pct_clean, max_discount_pct
FROM priced WHERE discount_pct_clean > max_discount_pct
UNION ALL
SELECT transaction_id, 'unlisted_product', product_name, NULL, NULL FROM priced WHERE product_key IS NULL
