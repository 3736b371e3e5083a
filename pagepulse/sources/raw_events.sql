-- The input log and the feed, told apart by origin, with each text read as a raw event.
WITH texts AS (
    SELECT 'log' AS origin, log_partition, log_offset, logged_at AT TIME ZONE 'UTC' AS logged_at,
        msg_value AS body
    FROM input_log
    UNION ALL BY NAME
    SELECT 'feed' AS origin, message_id, event_type, payload AS body FROM feed_messages
),
documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc FROM texts
),
fields AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.page_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.page_id' AS BIGINT) END AS page_id,
        doc ->> '$.page_title' AS page_title,
        doc ->> '$.performer.user_text' AS user_name,
        CASE WHEN json_type(doc, '$.performer.user_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.performer.user_id' AS BIGINT) END AS user_id,
        CASE WHEN json_type(doc, '$.performer.user_is_bot') = 'BOOLEAN'
            THEN (doc ->> '$.performer.user_is_bot') = 'true' END AS is_bot,
        doc ->> '$.meta.domain' AS domain,
        doc ->> '$.meta.dt' AS time_text,
        doc ->> '$.meta.id' AS event_id
    FROM documents
)
SELECT *,
    page_id IS NOT NULL AND page_title IS NOT NULL AND user_name IS NOT NULL AND user_id IS NOT NULL
        AND domain IS NOT NULL AND time_text IS NOT NULL AS is_complete,
    date_trunc('milliseconds', CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN TRY_CAST(time_text AS TIMESTAMP)
    END) AS created_at
FROM fields
