-- Every row of both dictionaries.
SELECT 'dict1_data' AS table_name, * FROM dict1_data
UNION ALL BY NAME
SELECT 'dict2_data' AS table_name, * FROM dict2_data
