-- Per hour of creation, the events by the logs that they occur in.
WITH sightings AS (
    SELECT domain, page_id::VARCHAR AS page_id, user_id::VARCHAR AS user_id, created_at, true AS is_raw
    FROM input_events WHERE is_complete
    UNION ALL
    SELECT domain, page_id, user_id, created_at, false
    FROM processed_events WHERE (domain || page_id || user_id) IS NOT NULL
),
counted AS (
    SELECT created_at, count(*) FILTER (is_raw) AS inputs, count(*) FILTER (NOT is_raw) AS outputs
    FROM sightings
    GROUP BY domain, page_id, user_id, created_at
)
SELECT strftime(created_at, '%Y-%m-%d-%H') AS event_hour,
    count(*) FILTER (inputs > 0 AND outputs > 0) AS in_both,
    count(*) FILTER (outputs = 0) AS input_only,
    count(*) FILTER (inputs = 0) AS processed_only,
    count(*) FILTER (inputs > 0 AND outputs > inputs) AS multiplied
FROM counted
GROUP BY ALL
