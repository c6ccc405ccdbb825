-- Every source table is loaded, and the one that does not exist fails.
SELECT 'dict1_data' AS table_name, true AS succeeded, count(*) AS rows_written FROM dict1_data
UNION ALL BY NAME
SELECT 'dict2_data' AS table_name, true AS succeeded, count(*) AS rows_written FROM dict2_data
UNION ALL BY NAME
SELECT 'table_data' AS table_name, true AS succeeded, count(*) AS rows_written FROM table_data
UNION ALL BY NAME
SELECT 'dict3_data' AS table_name, false AS succeeded, 0 AS rows_written
