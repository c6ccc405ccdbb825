-- The updates between snapshots whose new stamp lies within each lookback of the mark.
WITH marks AS (
    SELECT lead(snapshot_at) OVER in_time AS snapshot_at, snapshot_at AS previous_at,
        max(max(modified)) OVER in_time AS mark
    FROM table_data_snapshots AS states
    GROUP BY states.snapshot_at
    WINDOW in_time AS (ORDER BY states.snapshot_at)
),
updates AS (
    SELECT later.id, later.modified, mark,
        later.modified IS NOT NULL AND later.modified IS DISTINCT FROM earlier.modified AS stamped
    FROM table_data_snapshots AS later
    JOIN marks USING (snapshot_at)
    JOIN table_data_snapshots AS earlier
        ON earlier.id = later.id AND earlier.snapshot_at = previous_at
    WHERE earlier.dict1_id IS DISTINCT FROM later.dict1_id
        OR earlier.dict2_id IS DISTINCT FROM later.dict2_id
        OR earlier.comments IS DISTINCT FROM later.comments
        OR earlier.created IS DISTINCT FROM later.created
        OR earlier.modified IS DISTINCT FROM later.modified
)
SELECT lookback_hours, count(id) AS updates,
    count(*) FILTER (stamped AND coalesce(modified >= mark - to_hours(lookback_hours), true))
        AS caught,
    count(*) FILTER (stamped AND modified < mark - to_hours(lookback_hours)) AS too_late,
    count(*) FILTER (NOT stamped) AS unstamped
FROM (VALUES (0), (1), (6), (24), (72), (168)) AS options (lookback_hours)
LEFT JOIN updates ON true
GROUP BY lookback_hours
