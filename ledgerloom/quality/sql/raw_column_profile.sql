WITH cells AS (
    SELECT 'sales_transactions' AS table_name, column_name, value
    FROM sales_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_id, loaded_at)))
    UNION ALL
    SELECT 'customer_master', column_name, value
    FROM customer_master UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_id, loaded_at)))
    UNION ALL
    SELECT 'monthly_targets', column_name, value
    FROM monthly_targets UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'product_pricing', column_name, value
    FROM product_pricing UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_id)))
),
counted AS (SELECT *, trim(value, ' ') <> '' AS filled, count(*) AS n FROM cells GROUP BY ALL),
text_columns AS (
    SELECT DISTINCT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('sales_transactions', 'customer_master', 'monthly_targets', 'product_pricing')
        AND data_type = 'VARCHAR'
)
SELECT table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (NOT filled), 0)::BIGINT AS blank_count,
    coalesce(sum(n) FILTER (filled AND (value LIKE ' %' OR value LIKE '% ')), 0)::BIGINT AS padded_count,
    count(*) FILTER (filled) AS distinct_count,
    (max(length(value)) FILTER (filled))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (filled) AS top_value,
    coalesce(max(n) FILTER (filled), 0) AS top_count
FROM text_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
