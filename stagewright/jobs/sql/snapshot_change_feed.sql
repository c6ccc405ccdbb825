-- The differences between each snapshot and the one before it.
WITH times AS (
    SELECT snapshot_at, row_number() OVER in_time AS state_no,
        lead(snapshot_at) OVER in_time AS next_at
    FROM (SELECT DISTINCT snapshot_at FROM table_data_snapshots)
    WINDOW in_time AS (ORDER BY snapshot_at)
),
earlier AS (
    SELECT next_at AS snapshot_at, id, dict1_id, dict2_id, comments, created, modified
    FROM table_data_snapshots JOIN times USING (snapshot_at) WHERE next_at IS NOT NULL
),
later AS (
    SELECT snapshot_at, id, dict1_id, dict2_id, comments, created, modified
    FROM table_data_snapshots JOIN times USING (snapshot_at) WHERE state_no > 1
),
changes AS (
    SELECT *, 'insert' AS change_type FROM later ANTI JOIN earlier USING (snapshot_at, id)
    UNION ALL BY NAME
    SELECT *, 'delete' AS change_type FROM earlier ANTI JOIN later USING (snapshot_at, id)
    UNION ALL BY NAME
    SELECT later.*, 'update' AS change_type,
        concat_ws(',',
            if(earlier.dict1_id IS DISTINCT FROM later.dict1_id, 'dict1_id', NULL),
            if(earlier.dict2_id IS DISTINCT FROM later.dict2_id, 'dict2_id', NULL),
            if(earlier.comments IS DISTINCT FROM later.comments, 'comments', NULL),
            if(earlier.created IS DISTINCT FROM later.created, 'created', NULL),
            if(earlier.modified IS DISTINCT
            FROM later.modified, 'modified', NULL)) AS changed_columns,
        coalesce(later.modified > earlier.modified, later.modified IS NOT NULL) AS cursor_advanced
    FROM later JOIN earlier USING (snapshot_at, id)
    WHERE changed_columns <> ''
)
SELECT snapshot_at, id, change_type, dict1_id, dict2_id, comments, created, modified,
    changed_columns, cursor_advanced
FROM changes
