-- The stamped source rows.
WITH source AS (
    SELECT 'dict1_data' AS table_name, * RENAME (dict_id AS id) FROM dict1_data
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, * FROM table_data
)
SELECT table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified
FROM source
WHERE modified IS NOT NULL
