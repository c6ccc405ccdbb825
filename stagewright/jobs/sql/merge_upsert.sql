-- The source's facts, overlaid with the stamped rows of the last snapshot.
WITH batch AS (
    SELECT * EXCLUDE (snapshot_at) FROM table_data_snapshots
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM table_data_snapshots) AND modified IS NOT NULL
)
SELECT *, 1 AS run_no FROM table_data ANTI JOIN batch USING (id)
UNION ALL
SELECT *, 2 FROM batch
