-- Event ids with several records in the input log.
SELECT event_id, count(*) AS deliveries, count(DISTINCT body) AS versions,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM input_events
WHERE event_id <> ''
GROUP BY event_id
HAVING deliveries > 1
