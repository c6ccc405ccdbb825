-- The size of each stage table and view before it is emptied.
WITH relations AS (
    SELECT 'stage_dict1_data' AS relation_name, false AS is_view, count(*) AS rows_before
    FROM stage_dict1_data
    UNION ALL BY NAME
    SELECT 'stage_dict2_data' AS relation_name, false AS is_view, count(*) AS rows_before
    FROM stage_dict2_data
    UNION ALL BY NAME
    SELECT 'stage_table_data' AS relation_name, false AS is_view, count(*) AS rows_before
    FROM stage_table_data
    UNION ALL BY NAME
    SELECT 'stage_loads' AS relation_name, false AS is_view, count(*) AS rows_before
    FROM stage_loads
    UNION ALL BY NAME
    SELECT 'dict1_data_a' AS relation_name, true AS is_view, count(DISTINCT dict_id) AS rows_before
    FROM stage_dict1_data JOIN stage_loads USING (load_id) WHERE status = 0
    UNION ALL BY NAME
    SELECT 'dict2_data_a' AS relation_name, true AS is_view, count(DISTINCT dict_id) AS rows_before
    FROM stage_dict2_data JOIN stage_loads USING (load_id) WHERE status = 0
    UNION ALL BY NAME
    SELECT 'table_data_a' AS relation_name, true AS is_view, count(DISTINCT id) AS rows_before
    FROM stage_table_data JOIN stage_loads USING (load_id) WHERE status = 0
)
SELECT *, CAST(0 AS BIGINT) AS rows_after, true AS schema_kept FROM relations
