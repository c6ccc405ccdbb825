-- One row per run of consecutive snapshots that hold an entry unchanged.
WITH times AS (
    SELECT snapshot_at, row_number() OVER in_time AS state_no,
        lead(snapshot_at) OVER in_time AS next_at
    FROM (SELECT DISTINCT snapshot_at FROM dict1_data_snapshots)
    WINDOW in_time AS (ORDER BY snapshot_at)
),
islands AS (
    SELECT *, state_no - row_number() OVER (
        PARTITION BY dict_id, dict_value, created, modified ORDER BY state_no
    ) AS island
    FROM dict1_data_snapshots JOIN times USING (snapshot_at)
)
SELECT dict_id, dict_value, created, modified,
    min(snapshot_at) AS valid_from, last(next_at ORDER BY state_no) AS valid_to
FROM islands
GROUP BY dict_id, dict_value, created, modified, island
