WITH spellings AS (SELECT sales_rep, count(*) AS sale_rows FROM silver_sales WHERE sales_rep IS NOT NULL GROUP BY ALL),
roster AS (
    SELECT row_id, sales_rep AS name, upper(string_split(sales_rep, ' ')[-1]) AS surname
    FROM silver_targets WHERE sales_rep <> ''
)
SELECT sales_rep,
    coalesce(arg_min(name, row_id), sales_rep) AS sales_rep_clean,
    count(name) > 0 AS is_matched,
    sale_rows
FROM spellings LEFT JOIN roster ON ends_with(upper(sales_rep), surname)
GROUP BY sales_rep, sale_rows
