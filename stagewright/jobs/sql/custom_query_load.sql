-- The three rows with the smallest keys of each dictionary.
WITH entries AS (
    SELECT 'dict1_data' AS table_name, * FROM dict1_data
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, * FROM dict2_data
)
SELECT table_name, CAST(row_number() OVER by_key AS INTEGER) AS row_no,
    dict_id, dict_value, created, modified
FROM entries
WINDOW by_key AS (PARTITION BY table_name ORDER BY dict_id)
QUALIFY row_no <= 3
