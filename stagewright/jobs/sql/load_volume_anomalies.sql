-- Each incremental load's keys against the median of its table's loads.
WITH staged AS (
    SELECT 'stage_dict1_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict1_data
    UNION ALL BY NAME
    SELECT 'stage_dict2_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict2_data
    UNION ALL BY NAME
    SELECT 'stage_table_data' AS table_name, * FROM stage_table_data
),
committed AS (
    SELECT staged.*, load_mode, inserted_at AS loaded_at
    FROM staged JOIN stage_loads USING (load_id)
    WHERE status = 0
),
volumes AS (
    SELECT table_name, load_id, count(DISTINCT id) AS key_count,
        median(key_count) OVER (PARTITION BY table_name) AS median_keys
    FROM committed WHERE load_mode = 'incremental'
    GROUP BY table_name, load_id
)
SELECT *, median(abs(key_count - median_keys)) OVER (PARTITION BY table_name) AS spread,
    (key_count - median_keys) / nullif(spread, 0) AS score,
    abs(key_count - median_keys) > 5 * spread AS unusual
FROM volumes
