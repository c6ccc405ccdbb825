-- Keys from 1 on, as many as each source table has rows.
WITH sizes AS (
    SELECT 'dict1_data' AS table_name, count(*) AS row_count FROM dict1_data
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, count(*) AS row_count FROM dict2_data
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, count(*) AS row_count FROM table_data
)
SELECT *, nullif(least(row_count, 1), 0) AS first_key, nullif(row_count, 0) AS last_key FROM sizes
