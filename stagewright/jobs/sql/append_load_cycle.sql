-- Every version that an initial load and the later cursor loads append.
WITH snapshots AS (
    SELECT 'dict1_data' AS table_name, * RENAME (dict_id AS id) FROM dict1_data_snapshots
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, * RENAME (dict_id AS id) FROM dict2_data_snapshots
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, * FROM table_data_snapshots
),
runs AS (
    SELECT table_name, snapshot_at, max(modified) AS greatest_stamp,
        CAST(row_number() OVER in_time AS INTEGER) AS run_no,
        lead(snapshot_at) OVER in_time AS next_at
    FROM snapshots
    GROUP BY table_name, snapshot_at
    WINDOW in_time AS (PARTITION BY table_name ORDER BY snapshot_at)
),
marked AS (
    SELECT *, max(greatest_stamp) FILTER (run_no > 1) OVER (
        PARTITION BY table_name ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM runs
),
states AS (
    SELECT * FROM snapshots JOIN marked USING (table_name, snapshot_at)
),
loaded AS (
    SELECT * FROM states WHERE run_no = 1 OR table_name = 'dict2_data'
    UNION ALL
    SELECT * FROM states
    WHERE run_no > 1 AND modified >= coalesce(mark, modified)
    QUALIFY run_no = min(run_no) OVER (PARTITION BY table_name, id, modified)
)
SELECT table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified, run_no,
    run_no = max(run_no) OVER (PARTITION BY table_name, id) AS is_actual
FROM loaded
