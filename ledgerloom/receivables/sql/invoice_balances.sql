WITH charged AS (
    SELECT customer_key, upper(invoice_no) AS invoice_key, min(txn_date) AS invoice_date, sum(net_amount_clean) AS due
    FROM valid_sales
    WHERE net_amount_clean IS NOT NULL AND coalesce(status_clean, '') NOT IN ('Cancelled', 'Failed', 'Refunded')
        AND (txn_date IS NULL OR txn_date <= DATE '2025-03-31')
    GROUP BY ALL
),
settled AS (SELECT customer_key, invoice_key, sum(amount_clean) AS paid FROM payments_to_date GROUP BY ALL)
SELECT customer_key, invoice_key, invoice_date, DATE '2025-03-31' - invoice_date AS days,
    due - coalesce(paid, 0) AS balance
FROM charged LEFT JOIN settled USING (customer_key, invoice_key)
