-- The events that have a time, all from the first run.
SELECT *, 1 AS run_no FROM events WHERE ts IS NOT NULL
