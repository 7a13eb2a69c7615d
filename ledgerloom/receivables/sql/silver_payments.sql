WITH cells AS (
    SELECT row_id, nullif(trim(COLUMNS('^(payment_id|customer_id|invoice_no)$'), ' '), ''),
        try_cast(regexp_extract(payment_date, '^[0-9]+$') AS INTEGER) AS serial,
        try_strptime(regexp_extract(payment_date, '^[0-9][0-9]?-[A-Za-z]{3}-[0-9]{4}$'), '%d-%b-%Y')::DATE AS spelt,
        try_cast(regexp_replace(amount, '[^\d.]', '', 'g') AS DECIMAL(18, 2)) AS size,
        regexp_matches(regexp_extract(amount, '^\D*'), '[-(]') AS is_returned
    FROM payments_received
),
checked AS (
    SELECT row_id, payment_id, customer_id, invoice_no,
        CASE WHEN serial <= 2958465 THEN DATE '1899-12-30' + serial WHEN year(spelt) > 0 THEN spelt END AS paid_on,
        if(is_returned, -size, size) AS amount_clean,
        payment_id IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY upper(payment_id)) AS is_copy
    FROM cells
),
judged AS (
    SELECT *, [reason FOR reason IN [
        if(payment_id IS NULL, 'missing_payment_id', NULL), if(customer_id IS NULL, 'missing_customer_id', NULL),
        if(paid_on IS NULL, 'missing_date', NULL), if(amount_clean IS NULL, 'missing_amount', NULL),
        if(is_copy, 'duplicate', NULL)] IF reason IS NOT NULL] AS reasons
    FROM checked
)
SELECT * EXCLUDE (is_copy, reasons), if(len(reasons) = 0, 'VALID', 'REJECT') AS record_status, reasons AS reject_reasons
FROM judged
