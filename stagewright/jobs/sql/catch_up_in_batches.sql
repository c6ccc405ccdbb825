-- Loads of a tenth of the backlog each, stretched over ties.
WITH RECURSIVE stamps AS (
    SELECT modified, CAST(sum(count(*)) OVER (ORDER BY modified) AS BIGINT) AS rows_through,
        CAST(sum(count(*)) OVER () AS BIGINT) AS backlog
    FROM table_data WHERE modified IS NOT NULL GROUP BY modified
),
steps (round_no, before, through) AS (
    SELECT 0, CAST(0 AS BIGINT), CAST(0 AS BIGINT)
    UNION ALL
    SELECT round_no + 1, through, min(rows_through)
    FROM steps JOIN stamps
        ON rows_through > through AND rows_through >= least(through + (backlog + 9) // 10, backlog)
    GROUP BY round_no, through
)
SELECT round_no, through - before AS row_count, min(modified) AS first_modified,
    max(modified) AS last_modified, backlog - through AS rows_left
FROM steps JOIN stamps ON rows_through > before AND rows_through <= through
GROUP BY ALL
