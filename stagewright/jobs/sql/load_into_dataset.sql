-- The declared comment and the size of each table.
SELECT 'dict1_data' AS table_name,
    'Dictionary whose updates are stamped' AS comment, count(*) AS row_count
FROM dict1_data
UNION ALL BY NAME
SELECT 'dict2_data' AS table_name,
    'Dictionary whose changes show only between full reads' AS comment, count(*) AS row_count
FROM dict2_data
UNION ALL BY NAME
SELECT 'table_data' AS table_name,
    'Facts, each naming one entry of both dictionaries' AS comment, count(*) AS row_count
FROM table_data
