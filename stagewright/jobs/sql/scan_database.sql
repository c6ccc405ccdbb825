-- Every row of the three source tables.
SELECT 'dict1_data' AS table_name, * FROM dict1_data
UNION ALL BY NAME
SELECT 'dict2_data' AS table_name, * FROM dict2_data
UNION ALL BY NAME
SELECT 'table_data' AS table_name, * FROM table_data
