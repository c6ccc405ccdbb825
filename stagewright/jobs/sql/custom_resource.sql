-- Each alias listed in a dictionary record.
WITH objects AS (
    SELECT DISTINCT record_id, resource, batch_no, TRY_CAST(payload AS JSON) AS body
    FROM resource_records
    WHERE json_type(body) = 'OBJECT'
),
lists AS (
    SELECT record_id, last(field.value ORDER BY field.id) AS listed
    FROM objects, json_each(body) AS field
    WHERE resource = 'dict1_data' AND field.key = 'aliases'
    GROUP BY record_id
),
aliases AS (
    SELECT record_id, TRY_CAST(item.key AS INTEGER) + 1 AS alias_no, item.value ->> '$' AS alias
    FROM lists, json_each(listed) AS item
    WHERE json_type(listed) = 'ARRAY' AND item.type = 'VARCHAR'
)
SELECT * FROM aliases
