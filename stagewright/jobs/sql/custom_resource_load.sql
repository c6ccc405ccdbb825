-- The records that have all the fields of their table, rightly typed.
WITH objects AS (
    SELECT DISTINCT record_id, resource, batch_no, TRY_CAST(payload AS JSON) AS body
    FROM resource_records
    WHERE json_type(body) = 'OBJECT'
),
fields AS (
    SELECT record_id, resource, batch_no, field.key AS name, field.value ->> '$' AS text, CASE
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN if(regexp_full_match(text, '-?\d+'), 'integer', 'float')
        WHEN field.type <> 'VARCHAR' THEN lower(field.type)
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
            AND year(TRY_CAST(text AS TIMESTAMP)) > 0 THEN 'timestamp'
        ELSE 'string'
    END AS kind
    FROM objects, json_each(body) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY record_id, field.key)
),
typed AS (
    SELECT record_id, name, kind, text,
        if(kind IN ('string', 'timestamp'), text, NULL) AS string_value,
        if(kind = 'integer', TRY_CAST(text AS BIGINT), NULL) AS integer_value,
        if(kind = 'timestamp', TRY_CAST(text AS TIMESTAMP), NULL) AS time_value
    FROM fields
),
candidates AS (
    SELECT record_id, resource AS table_name, resource = 'table_data' AS is_fact,
        resource <> 'dict2_data' AS has_times,
        max(integer_value) FILTER (name = if(resource = 'table_data', 'id', 'dict_id')) AS id,
        max(string_value) FILTER (name = 'dict_value' AND resource <> 'table_data') AS dict_value,
        max(integer_value) FILTER (name = 'dict1_id' AND resource = 'table_data') AS dict1_id,
        max(integer_value) FILTER (name = 'dict2_id' AND resource = 'table_data') AS dict2_id,
        max(string_value) FILTER (name = 'comments' AND resource = 'table_data') AS comments,
        max(time_value) FILTER (name = 'created' AND resource <> 'dict2_data') AS created,
        max(time_value) FILTER (name = 'modified' AND resource <> 'dict2_data') AS modified,
        count(*) FILTER (name = 'modified' AND kind NOT IN ('null', 'timestamp')) AS bad_stamps
    FROM objects JOIN typed USING (record_id)
    WHERE resource IN ('dict1_data', 'dict2_data', 'table_data')
    GROUP BY record_id, resource
)
SELECT record_id, table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified
FROM candidates
WHERE id IS NOT NULL
    AND if(is_fact, dict1_id IS NOT NULL AND dict2_id IS NOT NULL AND comments IS NOT NULL,
        dict_value IS NOT NULL)
    AND (NOT has_times OR (created IS NOT NULL AND bad_stamps = 0))
