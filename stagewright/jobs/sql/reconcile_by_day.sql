-- Facts per creation day in the source, in the actual view, and equal in both.
WITH fact_actual AS (
    SELECT DISTINCT ON (id) staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
    ORDER BY id, inserted_at DESC, load_id DESC
),
sides AS (
    SELECT created, 'source' AS side FROM table_data
    UNION ALL
    SELECT created, 'view' FROM fact_actual
    UNION ALL
    SELECT created, 'both' FROM (
        SELECT * FROM table_data
        INTERSECT
        SELECT id, dict1_id, dict2_id, comments, created, modified FROM fact_actual
    )
)
SELECT CAST(created AS DATE) AS created_day,
    count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'view') AS view_rows,
    count(*) FILTER (side = 'both') AS matching_rows,
    source_rows = matching_rows AND view_rows = matching_rows AS in_sync
FROM sides
GROUP BY created_day
