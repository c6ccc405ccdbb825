-- The size of every table and view.
WITH stage AS (
    SELECT 'stage_dict1_data' AS relation_name, false AS is_view, count(*) AS row_count
    FROM stage_dict1_data
    UNION ALL BY NAME
    SELECT 'stage_dict2_data' AS relation_name, false AS is_view, count(*) AS row_count
    FROM stage_dict2_data
    UNION ALL BY NAME
    SELECT 'stage_table_data' AS relation_name, false AS is_view, count(*) AS row_count
    FROM stage_table_data
    UNION ALL BY NAME
    SELECT 'stage_loads' AS relation_name, false AS is_view, count(*) AS row_count
    FROM stage_loads
    UNION ALL BY NAME
    SELECT 'dict1_data_a' AS relation_name, true AS is_view, count(DISTINCT dict_id) AS row_count
    FROM stage_dict1_data JOIN stage_loads USING (load_id) WHERE status = 0
    UNION ALL BY NAME
    SELECT 'dict2_data_a' AS relation_name, true AS is_view, count(DISTINCT dict_id) AS row_count
    FROM stage_dict2_data JOIN stage_loads USING (load_id) WHERE status = 0
    UNION ALL BY NAME
    SELECT 'table_data_a' AS relation_name, true AS is_view, count(DISTINCT id) AS row_count
    FROM stage_table_data JOIN stage_loads USING (load_id) WHERE status = 0
),
source AS (
    SELECT 'dict1_data' AS relation_name, count(*) AS row_count FROM dict1_data
    UNION ALL BY NAME
    SELECT 'dict2_data' AS relation_name, count(*) AS row_count FROM dict2_data
    UNION ALL BY NAME
    SELECT 'table_data' AS relation_name, count(*) AS row_count FROM table_data
)
SELECT relation_name, 'stage' AS dataset, is_view, row_count FROM stage
UNION ALL
SELECT relation_name, 'source', false, row_count FROM source
