-- Per load, how its facts differ from the rows before them.
WITH fact_committed AS (
    SELECT staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, load_id) AS position
    FROM (SELECT DISTINCT * FROM fact_committed)
),
compared AS (
    SELECT later.load_id, earlier.id IS NOT NULL AS known,
        earlier.dict1_id IS DISTINCT FROM later.dict1_id AS dict1,
        earlier.dict2_id IS DISTINCT FROM later.dict2_id AS dict2,
        earlier.comments IS DISTINCT FROM later.comments AS text,
        earlier.modified IS DISTINCT FROM later.modified AS stamp
    FROM numbered AS later
    LEFT JOIN numbered AS earlier ON earlier.id = later.id AND earlier.position = later.position - 1
)
SELECT load_id, count(*) AS key_count, count(*) FILTER (NOT known) AS new_keys,
    count(*) FILTER (known AND dict1) AS dict1_changed,
    count(*) FILTER (known AND dict2) AS dict2_changed,
    count(*) FILTER (known AND text) AS comments_changed,
    count(*) FILTER (known AND NOT (dict1 OR dict2 OR text) AND stamp) AS stamp_only,
    count(*) FILTER (known AND NOT (dict1 OR dict2 OR text OR stamp)) AS unchanged
FROM compared
GROUP BY load_id
