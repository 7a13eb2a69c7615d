WITH invoices AS (
    SELECT *, regexp_replace(upper(invoice_no), '\d+$', '') AS series, regexp_extract(invoice_no, '\d+$') AS digits,
        date_trunc('month', txn_date)::DATE AS month
    FROM valid_sales WHERE txn_date IS NOT NULL
)
SELECT transaction_id, series, digits::BIGINT AS number, txn_date, lag(month) OVER in_order AS expected_month,
    net_amount_clean AS net_amount
FROM invoices
WHERE length(digits) BETWEEN 1 AND 18
WINDOW in_order AS (PARTITION BY series ORDER BY digits::BIGINT, row_id)
QUALIFY expected_month = lead(month) OVER in_order AND expected_month <> month
