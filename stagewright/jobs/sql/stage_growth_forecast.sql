-- A least-squares line through each table's size on every day, extended.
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
days AS (
    SELECT unnest(
        generate_series(min(inserted_at::DATE), max(inserted_at::DATE), INTERVAL 1 DAY)
    )::DATE AS day, max(inserted_at::DATE) AS last_day
    FROM stage_loads WHERE status = 0
),
names (table_name) AS (
    VALUES ('stage_dict1_data'), ('stage_dict2_data'), ('stage_table_data')
),
points AS (
    SELECT table_name, day - last_day AS x,
        (SELECT count(*) FROM committed
         WHERE committed.table_name = names.table_name AND loaded_at::DATE <= day) AS y
    FROM names, days
),
lines AS (
    SELECT table_name, max(y) AS current_rows,
        if(count(*) > 1, regr_slope(y, x), 0) AS rows_per_day,
        if(count(*) > 1, regr_intercept(y, x), max(y)) AS fitted_now
    FROM points GROUP BY table_name
)
SELECT table_name, horizon_days, current_rows, rows_per_day,
    fitted_now + rows_per_day * horizon_days AS forecast_rows
FROM lines, (VALUES (7), (30), (90)) AS horizons (horizon_days)
