SELECT row_id,
    trim(COLUMNS('^(sales_rep|region)$'), ' '),
    try_cast(regexp_extract(COLUMNS('_2[45]$|annual_target'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(18, 2))
FROM monthly_targets
