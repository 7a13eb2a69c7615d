WITH aged AS (
    SELECT customer_key,
        sum(balance) FILTER (balance > 0 AND days <= 30) AS days_0_30,
        sum(balance) FILTER (balance > 0 AND days BETWEEN 31 AND 60) AS days_31_60,
        sum(balance) FILTER (balance > 0 AND days BETWEEN 61 AND 90) AS days_61_90,
        sum(balance) FILTER (balance > 0 AND days > 90) AS days_over_90,
        sum(balance) FILTER (balance > 0 AND days IS NULL) AS undated,
        -sum(balance) FILTER (balance < 0) AS overpaid,
        sum(balance) AS invoiced
    FROM invoice_balances GROUP BY ALL
),
loose AS (SELECT customer_key, sum(amount_clean) AS unapplied FROM unapplied_payments GROUP BY ALL),
accounts AS (
    SELECT customer_key, coalesce(COLUMNS('^(days_.*|undated|overpaid|invoiced|unapplied)$'), 0)::DECIMAL(28, 2),
        outstanding
    FROM aged FULL JOIN loose USING (customer_key) FULL JOIN valid_customers USING (customer_key)
)
SELECT * EXCLUDE (invoiced, outstanding), (invoiced - unapplied)::DECIMAL(28, 2) AS ledger_balance,
    outstanding AS master_outstanding, (ledger_balance - outstanding)::DECIMAL(28, 2) AS difference
FROM accounts
