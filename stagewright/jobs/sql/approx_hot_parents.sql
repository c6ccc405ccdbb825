-- The ten most frequent parents of each kind among all staged facts.
WITH links AS (
    SELECT 'dict1_id' AS parent_column, dict1_id AS parent_id, id FROM stage_table_data
    UNION ALL
    SELECT 'dict2_id', dict2_id, id FROM stage_table_data
),
counts AS (
    SELECT parent_column, parent_id, count(*) AS estimated_rows FROM links GROUP BY ALL
)
SELECT parent_column, CAST(row_number() OVER by_count AS INTEGER) AS rank_no, parent_id,
    estimated_rows, (SELECT count(*) FROM stage_table_data) AS total_rows
FROM counts
WINDOW by_count AS (PARTITION BY parent_column ORDER BY estimated_rows DESC, parent_id)
QUALIFY rank_no <= 10
