SELECT * FROM valid_sales LEFT JOIN dim_date ON txn_date = calendar_date
