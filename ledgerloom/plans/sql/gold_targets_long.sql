SELECT row_id, sales_rep, strftime(strptime(month, '%b_%y'), '%b-%y') AS period, target_amount
FROM silver_targets UNPIVOT INCLUDE NULLS (target_amount FOR month IN (COLUMNS('_2[45]$')))
