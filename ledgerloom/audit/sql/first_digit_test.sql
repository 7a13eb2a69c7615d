WITH digits AS (
    SELECT branch_clean AS branch, regexp_extract(net_amount_clean::VARCHAR, '[1-9]')::INTEGER AS first_digit,
        unnest(range(1, 10))::INTEGER AS digit
    FROM valid_sales WHERE net_amount_clean > 0
),
shares AS (
    SELECT branch, digit, count(*) FILTER (first_digit = digit) AS observed,
        avg((first_digit = digit)::INTEGER) AS observed_share, log10(1 + 1 / digit) AS expected_share
    FROM digits GROUP BY branch, digit
)
SELECT *, avg(abs(observed_share - expected_share)) OVER (PARTITION BY branch) AS mean_abs_deviation FROM shares
