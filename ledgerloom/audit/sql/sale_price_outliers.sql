WITH centred AS (
    SELECT transaction_id, upper(product_name) AS product_key, unit_price_clean,
        median(unit_price_clean::DECIMAL(24, 4)) OVER (PARTITION BY upper(product_name)) AS centre
    FROM valid_sales WHERE product_name IS NOT NULL AND unit_price_clean IS NOT NULL
),
spread AS (SELECT *, median(abs(unit_price_clean - centre)) OVER (PARTITION BY product_key) AS usual FROM centred)
SELECT transaction_id, product_key, unit_price_clean, centre::DOUBLE AS median_price, usual::DOUBLE AS median_deviation
FROM spread WHERE abs(unit_price_clean - centre) > 5 * usual
