WITH shaped AS (
    SELECT row_id, onboarding_date,
        regexp_replace(regexp_replace(onboarding_date, '\d', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
        try_cast(regexp_extract(onboarding_date, '^(\d\d?)/\d\d?/\d{4}$', 1) AS INTEGER) AS a,
        try_cast(regexp_extract(onboarding_date, '^\d\d?/(\d\d?)/\d{4}$', 1) AS INTEGER) AS b
    FROM customer_master
),
attempts AS (
    SELECT *,
        CASE
            WHEN a <= 12 AND b > 12 THEN try_strptime(onboarding_date, '%m/%d/%Y')
            WHEN a IS NOT NULL THEN try_strptime(onboarding_date, '%d/%m/%Y')
            WHEN regexp_full_match(shape, '9999-99-99|9999/99/99|99?-aaa-9999|99? aaa 9999|a+ 99?, 9999')
                THEN try_strptime(onboarding_date, ['%Y-%m-%d', '%Y/%m/%d', '%d-%b-%Y', '%d %b %Y', '%B %d, %Y'])
        END::DATE AS day
    FROM shaped
)
SELECT row_id, onboarding_date,
    if(year(day) > 0, day, NULL) AS onboarding_date_clean,
    (onboarding_date_clean IS NOT NULL AND a <> b AND a <= 12 AND b <= 12) IS TRUE AS is_ambiguous
FROM attempts
