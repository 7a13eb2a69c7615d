SELECT * FROM payments_to_date ANTI JOIN invoice_balances USING (customer_key, invoice_key)
