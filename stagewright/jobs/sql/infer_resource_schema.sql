-- The records per resource, field and kind of value.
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
)
SELECT resource, name AS field_name, kind AS value_kind, count(*) AS record_count,
    min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM fields
GROUP BY ALL
