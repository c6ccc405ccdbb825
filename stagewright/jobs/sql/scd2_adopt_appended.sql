-- One row per run of consecutive staged copies that hold an entry unchanged.
WITH copies AS (
    SELECT load_id, inserted_at, row_number() OVER in_time AS copy_no,
        lead(inserted_at) OVER in_time AS next_at
    FROM stage_loads SEMI JOIN stage_dict2_data USING (load_id)
    WHERE status = 0
    WINDOW in_time AS (ORDER BY inserted_at, load_id)
),
entries AS (
    SELECT *,
        copy_no - row_number() OVER (PARTITION BY dict_id, dict_value ORDER BY copy_no) AS island
    FROM (SELECT DISTINCT * FROM stage_dict2_data) JOIN copies USING (load_id)
),
versions AS (
    SELECT dict_id, dict_value, first(load_id ORDER BY copy_no) AS load_id,
        min(inserted_at) AS valid_from, last(next_at ORDER BY copy_no) AS valid_to,
        max(copy_no) + 1 AS closing_copy
    FROM entries
    GROUP BY dict_id, dict_value, island
)
SELECT v.dict_id,
    CAST(row_number() OVER (PARTITION BY v.dict_id ORDER BY closing_copy) AS INTEGER) AS version_no,
    v.dict_value, v.load_id, valid_from, valid_to,
    CASE WHEN later.dict_id IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'deleted' END
        AS closed_by
FROM versions AS v
LEFT JOIN entries AS later ON later.dict_id = v.dict_id AND later.copy_no = closing_copy
