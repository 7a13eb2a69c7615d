WITH attempts AS (
    SELECT row_id, sale_date,
        try_cast(regexp_extract(sale_date, '^[0-9]+$') AS INTEGER) AS serial,
        try_strptime(regexp_extract(sale_date, '^[0-9][0-9]?-[A-Za-z]{3}-[0-9]{4}$'), '%d-%b-%Y')::DATE AS spelt
    FROM sales_transactions
)
SELECT row_id, sale_date,
    CASE WHEN serial <= 2958465 THEN DATE '1899-12-30' + serial WHEN year(spelt) > 0 THEN spelt END AS txn_date,
    CASE WHEN txn_date IS NOT NULL THEN 'parsed' WHEN trim(sale_date, ' ') <> '' THEN 'unreadable' ELSE 'blank' END
        AS outcome
FROM attempts
