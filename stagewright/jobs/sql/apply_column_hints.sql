-- The hinted fields of each dictionary record, and how many did not convert.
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
converted AS (
    SELECT record_id, name,
        if(name = 'dict_id' AND (kind = 'integer' OR regexp_full_match(text, '\d+')),
            TRY_CAST(text AS BIGINT), NULL) AS integer_value,
        if(name <> 'dict_id' AND kind = 'timestamp', TRY_CAST(text AS TIMESTAMP), NULL)
            AS time_value
    FROM fields
    WHERE name IN ('dict_id', 'created', 'modified') AND kind <> 'null'
)
SELECT record_id, batch_no, max(integer_value) AS dict_id,
    max(time_value) FILTER (name = 'created') AS created,
    max(time_value) FILTER (name = 'modified') AS modified,
    CAST(count(name) - count(integer_value) - count(time_value) AS INTEGER) AS failed_values
FROM objects LEFT JOIN converted USING (record_id)
WHERE resource = 'dict1_data'
GROUP BY record_id, batch_no
