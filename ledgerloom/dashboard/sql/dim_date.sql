WITH days AS (
    SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS calendar_date FROM valid_sales
)
SELECT calendar_date,
    strftime(calendar_date, '%b') AS month_name,
    strftime(calendar_date, '%b-%y') AS month_year,
    'FY' || (year(calendar_date) + (quarter(calendar_date) > 1)::INTEGER) AS fiscal_year,
    ['FQ4', 'FQ1', 'FQ2', 'FQ3'][quarter(calendar_date)] AS fiscal_quarter,
    ((month(calendar_date) + 8) % 12 + 1)::INTEGER AS fiscal_month_num
FROM days
