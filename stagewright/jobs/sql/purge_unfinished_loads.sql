-- Each load's rows per table: kept if it is completed, else quarantined.
WITH staged AS (
    SELECT 'stage_dict1_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict1_data
    UNION ALL BY NAME
    SELECT 'stage_dict2_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict2_data
    UNION ALL BY NAME
    SELECT 'stage_table_data' AS table_name, * FROM stage_table_data
)
SELECT table_name, load_id, count(*) AS rows_before, count(*) FILTER (status = 0) AS rows_kept,
    rows_before - rows_kept AS rows_quarantined
FROM staged LEFT JOIN stage_loads USING (load_id)
GROUP BY table_name, load_id
