-- Every load with its state and its rows per table.
WITH staged AS (
    SELECT 'dict1_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict1_data
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict2_data
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, * FROM stage_table_data
),
written AS (
    SELECT load_id,
        count(*) FILTER (table_name = 'dict1_data') AS dict1_rows,
        count(*) FILTER (table_name = 'dict2_data') AS dict2_rows,
        count(*) FILTER (table_name = 'table_data') AS fact_rows,
        count(*) - count(DISTINCT (table_name, id)) AS repeated_rows,
        max(modified) FILTER (table_name = 'table_data') AS max_modified
    FROM staged GROUP BY load_id
)
SELECT load_id,
    CASE WHEN status = 0 THEN 'completed' WHEN status <> 0 THEN 'failed' ELSE 'unlisted' END
        AS load_state,
    load_mode, inserted_at,
    coalesce(dict1_rows, 0) AS dict1_rows, coalesce(dict2_rows, 0) AS dict2_rows,
    coalesce(fact_rows, 0) AS fact_rows, coalesce(repeated_rows, 0) AS repeated_rows, max_modified
FROM stage_loads FULL JOIN written USING (load_id)
