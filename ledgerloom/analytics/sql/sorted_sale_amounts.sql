WITH labelled AS (
    SELECT coalesce(product_category_clean, 'Unknown') AS category, coalesce(region_clean, 'Unknown') AS area,
        net_amount_clean
    FROM valid_sales WHERE net_amount_clean IS NOT NULL
)
SELECT coalesce(category, 'ALL') AS product_category, coalesce(area, 'ALL') AS region,
    list_sort(list(net_amount_clean)) AS amounts
FROM labelled GROUP BY CUBE (category, area) HAVING count(*) > 0
