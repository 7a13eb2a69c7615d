WITH cells AS (
    SELECT row_id, sale.transaction_id, txn_date, net_amount_clean, total_amount_clean, discount_pct_clean,
        sale_date, net_amount, trim(sale_date, ' ') AS text,
        regexp_replace(regexp_replace(text, '\d', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape
    FROM valid_sales AS sale JOIN sales_transactions USING (row_id)
),
dates AS (
    SELECT *,
        try_cast(regexp_extract(text, '^\d+') AS INTEGER) AS serial,
        CASE
            WHEN regexp_full_match(shape, '9+|99999\.9+') THEN DATE '1899-12-30' + if(serial <= 2958465, serial, NULL)
            WHEN regexp_full_match(shape, '99?-aaa-99') THEN try_strptime(text[:-3] || '20' || text[-2:], '%d-%b-%Y')
            WHEN regexp_full_match(shape, '99?/99?/9999') THEN try_strptime(text, ['%d/%m/%Y', '%m/%d/%Y'])
            WHEN regexp_full_match(shape, '9999-99-99|9999/99/99|99?-aaa-9999|99? aaa 9999|a+ 99?, 9999')
                THEN try_strptime(text, ['%Y-%m-%d', '%Y/%m/%d', '%d-%b-%Y', '%d %b %Y', '%B %d, %Y'])
        END::DATE AS day,
        CASE
            WHEN regexp_full_match(shape, '9+|99?-aaa-9999') THEN 'padding_removed'
            WHEN contains(shape, '.') THEN 'time_of_day_removed'
            WHEN ends_with(shape, 'a-99') THEN 'century_added'
            WHEN try_strptime(text, '%d/%m/%Y') <> try_strptime(text, '%m/%d/%Y') THEN 'day_first_assumed'
            ELSE 'other_layout'
        END AS reading
    FROM cells WHERE txn_date IS NULL
),
amounts AS (
    SELECT *,
        try_cast(regexp_replace(net_amount, '[Rr][Ss]\.|[^\d.]', '', 'g') AS DECIMAL(18, 2)) AS typed,
        if(discount_pct_clean <= 100,
            round(total_amount_clean::DECIMAL(28, 2) * (100 - discount_pct_clean) * 0.01, 2), NULL) AS derived
    FROM cells WHERE net_amount_clean IS NULL
)
SELECT row_id, transaction_id, 'sale_date' AS column_name, sale_date AS raw_value,
    if(year(day) > 0, day::VARCHAR, NULL) AS proposed_value, if(year(day) > 0, reading, NULL) AS method
FROM dates
UNION ALL
SELECT row_id, transaction_id, 'net_amount', net_amount, coalesce(typed, derived)::VARCHAR,
    CASE WHEN typed IS NOT NULL THEN 'currency_mark_removed' WHEN derived IS NOT NULL THEN 'total_less_discount' END
FROM amounts
