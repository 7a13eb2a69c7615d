WITH held AS (
    SELECT customer_key,
        unnest([if(is_valid_pan = 1, 'pan ' || upper(pan_raw), NULL),
            if(is_valid_phone = 1, 'phone ' || phone_clean, NULL),
            if(email_clean LIKE '%@%', 'email ' || upper(email_clean), NULL)]) AS identifier
    FROM valid_customers
)
SELECT DISTINCT a.customer_key, b.customer_key AS neighbour FROM held AS a JOIN held AS b USING (identifier)
