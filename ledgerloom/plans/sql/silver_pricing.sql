WITH numbers AS (
    SELECT row_id,
        trim(COLUMNS('^product_'), ' '),
        regexp_extract(COLUMNS('base_price|_pct$'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1),
        regexp_extract(min_qty, '^ *(\d+) *$', 1) AS min_qty
    FROM product_pricing
)
SELECT row_id, product_category, product_name,
    try_cast(COLUMNS('base_price') AS DECIMAL(18, 2)),
    try_cast(COLUMNS('gst_rate_pct|commission_pct') AS DECIMAL(5, 2)),
    try_cast(COLUMNS('min_qty') AS BIGINT),
    try_cast(COLUMNS('max_discount_pct') AS DECIMAL(5, 2))
FROM numbers
