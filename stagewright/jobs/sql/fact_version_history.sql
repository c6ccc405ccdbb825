-- The staged facts that differ from the row before them, with validity ranges.
WITH fact_committed AS (
    SELECT staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, load_id) AS position
    FROM (SELECT DISTINCT * FROM fact_committed)
),
versions AS (
    SELECT later.*
    FROM numbered AS later
    LEFT JOIN numbered AS earlier ON earlier.id = later.id AND earlier.position = later.position - 1
    WHERE earlier.id IS DISTINCT FROM later.id
        OR earlier.dict1_id IS DISTINCT FROM later.dict1_id
        OR earlier.dict2_id IS DISTINCT FROM later.dict2_id
        OR earlier.comments IS DISTINCT FROM later.comments
        OR earlier.created IS DISTINCT FROM later.created
        OR earlier.modified IS DISTINCT FROM later.modified
)
SELECT id, CAST(row_number() OVER in_time AS INTEGER) AS version_no,
    dict1_id, dict2_id, comments, created, modified, load_id,
    loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY id ORDER BY position)
