-- The stamped rows of every table that has a stamp.
SELECT 'dict1_data' AS table_name, count(modified) AS modified_rows, count(*) AS row_count
FROM dict1_data
UNION ALL BY NAME
SELECT 'table_data' AS table_name, count(modified) AS modified_rows, count(*) AS row_count
FROM table_data
UNION ALL BY NAME
SELECT 'stage_dict1_data' AS table_name, count(modified) AS modified_rows, count(*) AS row_count
FROM stage_dict1_data
UNION ALL BY NAME
SELECT 'stage_table_data' AS table_name, count(modified) AS modified_rows, count(*) AS row_count
FROM stage_table_data
