-- The records of the processed log as clean events. Their log order is the order of position.
WITH documents AS (
    SELECT log_partition, log_offset, logged_at AT TIME ZONE 'UTC' AS logged_at, msg_key,
        CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value END AS doc
    FROM processed_log
),
fields AS (
    SELECT *,
        doc ->> '$.page_id' AS page_id,
        doc ->> '$.page_title' AS page_title,
        doc ->> '$.user_name' AS user_name,
        doc ->> '$.user_id' AS user_id,
        CASE WHEN json_type(doc, '$.is_bot') = 'BOOLEAN' THEN (doc ->> '$.is_bot') = 'true' END AS is_bot,
        doc ->> '$.domain' AS domain,
        doc ->> '$.created_at' AS time_text,
        doc ->> '$.date_hour' AS date_hour
    FROM documents
)
SELECT *,
    row_number() OVER (ORDER BY logged_at, log_partition, log_offset) AS position,
    date_trunc('milliseconds', CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN TRY_CAST(time_text AS TIMESTAMP)
    END) AS created_at
FROM fields
