WITH moments AS (
    SELECT *, (risk_rating, kyc_status_clean, credit_limit) AS tracked FROM usable_customer_records
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_key, loaded_at)
),
changes AS (
    SELECT * FROM moments
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_key ORDER BY loaded_at)
)
SELECT customer_key, row_number() OVER in_time AS version_no, loaded_at AS valid_from,
    lead(loaded_at) OVER in_time AS valid_to, risk_rating, kyc_status_clean, credit_limit
FROM changes
WINDOW in_time AS (PARTITION BY customer_key ORDER BY loaded_at)
