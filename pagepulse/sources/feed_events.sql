-- The feed's messages as raw events, with the reason why intake skips each, if it does.
SELECT *,
    CASE
        WHEN event_type IS DISTINCT FROM 'message' THEN 'not_message'
        WHEN doc IS NULL THEN 'not_object'
        WHEN json_type(doc, '$.meta.domain') IS NULL THEN 'no_domain'
        WHEN json_type(doc, '$.performer') <> 'OBJECT' THEN 'bad_performer'
    END AS reason
FROM raw_events
WHERE origin = 'feed'
