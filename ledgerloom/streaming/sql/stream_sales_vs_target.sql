SELECT * FROM gold_sales_vs_target
