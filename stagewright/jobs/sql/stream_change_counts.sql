-- Requests and their delays per hour and kind.
WITH requests AS (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(changed_at) AS delay FROM table_data_changes
)
SELECT date_trunc('hour', changed_at) AS hour_start,
    if(op IN ('insert', 'update'), op, 'other') AS op_class, count(*) AS request_count,
    count(*) FILTER (delay > 3600000000) AS late_count,
    CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM requests
GROUP BY hour_start, op_class
