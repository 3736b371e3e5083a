-- Every path and JSON type in the input log's objects, outside arrays.
WITH RECURSIVE fields AS (
    SELECT log_partition, log_offset, logged_at, NULL::VARCHAR AS field_path, doc::JSON AS content
    FROM input_events
    WHERE doc IS NOT NULL
    UNION ALL
    SELECT log_partition, log_offset, logged_at, concat_ws('.', field_path, unnest(json_keys(content))),
        unnest(json_extract(content, '$.*'))
    FROM fields
    WHERE json_type(content) = 'OBJECT'
)
SELECT field_path,
    CASE json_type(content)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'float'
        ELSE coalesce(lower(json_type(content)), 'null')
    END AS json_type,
    count(DISTINCT (log_partition, log_offset)) AS records,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM fields
WHERE field_path IS NOT NULL
GROUP BY ALL
