-- The comments and the drifting fields of each fact record.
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
)
SELECT record_id, batch_no,
    max(string_value) FILTER (name = 'comments') AS comments,
    max(string_value) FILTER (name = 'channel') AS channel,
    max(integer_value) FILTER (name = 'priority') AS priority,
    max(TRY_CAST(text AS DOUBLE)) FILTER (name = 'weight' AND kind IN ('integer', 'float'))
        AS weight,
    max(text = 'true') FILTER (name = 'reviewed' AND kind = 'boolean') AS reviewed
FROM objects LEFT JOIN typed USING (record_id)
WHERE resource = 'table_data'
GROUP BY record_id, batch_no
