-- Every fact of the source or the stage, and what a full sync does to it.
WITH fact_actual AS (
    SELECT DISTINCT ON (id) staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
    ORDER BY id, inserted_at DESC, load_id DESC
),
synced AS (
    SELECT source.*, load_id, CASE
        WHEN actual.id IS NULL THEN 'inserted'
        WHEN source.dict1_id IS DISTINCT FROM actual.dict1_id
            OR source.dict2_id IS DISTINCT FROM actual.dict2_id
            OR source.comments IS DISTINCT FROM actual.comments
            OR source.created IS DISTINCT FROM actual.created
            OR source.modified IS DISTINCT FROM actual.modified THEN 'updated'
        ELSE 'kept'
    END AS outcome
    FROM table_data AS source LEFT JOIN fact_actual AS actual USING (id)
    UNION ALL BY NAME
    SELECT *, 'deleted' AS outcome FROM fact_actual ANTI JOIN table_data USING (id)
)
SELECT id, dict1_id, dict2_id, comments, created, modified, outcome,
    if(outcome = 'kept', load_id, 'new') AS loaded_by
FROM synced
