-- Two copies of the event log.
SELECT *, 1 AS run_no FROM events
UNION ALL
SELECT *, 2 FROM events
