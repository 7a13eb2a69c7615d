SELECT row_id, phone, phone_clean, is_valid_phone, pin_code, pin_code_clean, is_valid_pin,
    typed.risk_rating, cleaned.risk_rating AS risk_rating_clean, kyc_status, kyc_status_clean
FROM customer_master AS typed JOIN silver_customers AS cleaned USING (row_id)
