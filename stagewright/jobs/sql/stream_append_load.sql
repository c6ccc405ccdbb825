-- Each request once. The stamp differs in each run and is left out.
SELECT DISTINCT * FROM table_data_changes
