WITH cells AS (
    SELECT row_id,
        nullif(trim(COLUMNS('^(customer_id|customer_name|contact_person|email|address|city|state)$'), ' '), ''),
        nullif(upper(trim(COLUMNS('^(risk_rating|kyc_status)$'), ' ')), ''),
        nullif(regexp_replace(COLUMNS('^(phone|pin_code)$'), '\D', '', 'g'), ''),
        try_cast(regexp_replace(COLUMNS('^(credit_limit|outstanding)$'), '[^\d.]', '', 'g') AS DECIMAL(18, 2))
    FROM customer_master
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY upper(customer_id) ORDER BY row_id) AS dup_rank FROM cells)
SELECT row_id, customer_id, customer_name, contact_person, phone AS phone_clean, email AS email_clean, address, city,
    state, pin_code AS pin_code_clean, gst_no_raw, pan_raw, credit_limit, outstanding, risk_rating,
    onboarding_date_clean,
    (MAP {'COMPLETED': 'Completed', 'DONE': 'Completed', 'PENDING': 'Pending', 'EXPIRED': 'Expired'})[kyc_status]
        AS kyc_status_clean,
    is_valid_pan, is_valid_gst,
    (length(phone) IS NOT DISTINCT FROM 10)::INTEGER AS is_valid_phone,
    (length(pin_code) IS NOT DISTINCT FROM 6)::INTEGER AS is_valid_pin,
    dup_rank,
    (dup_rank > 1)::INTEGER AS is_duplicate_customer,
    if(dup_rank = 1 AND customer_id || customer_name IS NOT NULL, 'VALID', 'REJECT') AS record_status
FROM numbered
JOIN onboarding_dates_parsed USING (row_id)
JOIN (FROM tax_id_flags WHERE source_type = 'Customer Record') USING (row_id)
