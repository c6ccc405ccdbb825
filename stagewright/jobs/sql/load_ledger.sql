-- The rows that an initial load and a first incremental one write.
WITH source AS (
    SELECT 'dict1_data' AS table_name, * RENAME (dict_id AS id) FROM dict1_data
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, * RENAME (dict_id AS id) FROM dict2_data
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, * FROM table_data
)
SELECT 1 AS run_no, 'initial' AS load_mode, 0 AS status, count(*) AS row_count FROM source
UNION ALL
SELECT 2, 'incremental', 0, count(*)
FROM source WHERE modified IS NOT NULL OR table_name = 'dict2_data'
