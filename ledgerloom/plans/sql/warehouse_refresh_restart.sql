SELECT *, if(table_name LIKE 'silver%', 1, 2) AS built_in_run FROM warehouse_full_refresh
