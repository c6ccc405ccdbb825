-- Facts whose actual row has a smaller stamp than another of their versions.
WITH fact_committed AS (
    SELECT staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
),
versions AS (
    SELECT id,
        last(load_id ORDER BY loaded_at, load_id) AS actual_load_id,
        last(modified ORDER BY loaded_at, load_id) AS actual_modified,
        last(load_id ORDER BY modified NULLS FIRST, loaded_at, load_id) AS newest_load_id,
        max(modified) AS newest_modified
    FROM fact_committed GROUP BY id
)
SELECT * FROM versions
WHERE coalesce(actual_modified < newest_modified, newest_modified IS NOT NULL)
