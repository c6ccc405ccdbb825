-- The sizes of each source table, its stage table and its actual view.
WITH sizes AS (
    SELECT 'dict1_data' AS table_name, (SELECT count(*) FROM dict1_data) AS source_rows,
        count(*) AS stage_rows, count(DISTINCT dict_id) AS view_rows
    FROM stage_dict1_data JOIN stage_loads USING (load_id) WHERE status = 0
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, (SELECT count(*) FROM dict2_data) AS source_rows,
        count(*) AS stage_rows, count(DISTINCT dict_id) AS view_rows
    FROM stage_dict2_data JOIN stage_loads USING (load_id) WHERE status = 0
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, (SELECT count(*) FROM table_data) AS source_rows,
        count(*) AS stage_rows, count(DISTINCT id) AS view_rows
    FROM stage_table_data JOIN stage_loads USING (load_id) WHERE status = 0
)
SELECT *, stage_rows - view_rows AS surplus_rows, view_rows - source_rows AS difference,
    view_rows = source_rows AS ok
FROM sizes
