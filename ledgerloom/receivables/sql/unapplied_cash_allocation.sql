WITH cash AS (
    SELECT customer_key, payment_id, amount_clean,
        sum(greatest(amount_clean, 0)) OVER (PARTITION BY customer_key ORDER BY paid_on, row_id) AS cash_end,
        sum(amount_clean) OVER (PARTITION BY customer_key) AS spendable
    FROM unapplied_payments QUALIFY amount_clean > 0
),
debts AS (
    SELECT *, sum(balance) OVER (PARTITION BY customer_key ORDER BY invoice_date NULLS LAST, invoice_key) AS debt_end
    FROM invoice_balances WHERE balance > 0
)
SELECT payment_id, invoice_key, customer_key,
    (least(cash_end, debt_end, spendable) - greatest(cash_end - amount_clean, debt_end - balance))::DECIMAL(18, 2)
        AS allocated,
    (debt_end - least(cash_end, debt_end, spendable))::DECIMAL(28, 2) AS balance_after
FROM cash JOIN debts USING (customer_key)
WHERE least(cash_end, debt_end, spendable) > greatest(cash_end - amount_clean, debt_end - balance)
