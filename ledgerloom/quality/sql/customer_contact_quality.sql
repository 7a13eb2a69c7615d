SELECT upper(state) AS state_key,
    count(*) AS customers,
    count(*) FILTER (is_valid_phone = 0) AS bad_phones,
    count(*) FILTER (is_valid_pin = 0) AS bad_pins,
    count(*) - count(email_clean) AS missing_emails,
    count(*) - count(onboarding_date_clean) AS missing_onboarding,
    count(*) FILTER (kyc_status_clean IS DISTINCT FROM 'Completed') AS kyc_open,
    count(email_clean || onboarding_date_clean)
        FILTER (is_valid_phone + is_valid_pin = 2 AND kyc_status_clean = 'Completed') / count(*) AS complete_share
FROM valid_customers
GROUP BY ALL
