-- The facts last updated on each day, and their different stamps.
WITH stamps AS (
    SELECT modified, count(*) AS stamped FROM table_data WHERE modified IS NOT NULL GROUP BY ALL
)
SELECT CAST(modified AS DATE) AS modified_day, CAST(sum(stamped) AS BIGINT) AS updated_rows,
    count(*) AS transactions
FROM stamps
GROUP BY modified_day
