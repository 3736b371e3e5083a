-- The admitted feed messages with their keys.
WITH admitted AS (
    SELECT *, ['null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}'] AS empty FROM feed_events WHERE reason IS NULL
),
keyed AS (
    SELECT *,
        CASE
            WHEN NOT list_contains(empty, (doc -> '$.performer.user_id')::VARCHAR) THEN 'user_id'
            WHEN NOT list_contains(empty, (doc -> '$.page_id')::VARCHAR) THEN 'page_id'
            WHEN NOT list_contains(empty, (doc -> '$.meta.id')::VARCHAR) THEN 'event_id'
            ELSE 'fallback'
        END AS key_source
    FROM admitted
)
SELECT message_id, key_source,
    CASE key_source
        WHEN 'user_id' THEN doc ->> '$.performer.user_id'
        WHEN 'page_id' THEN doc ->> '$.page_id'
        WHEN 'event_id' THEN event_id
    END AS msg_key,
    body AS msg_value
FROM keyed
