-- Distinct bot creations per sliding six-hour window and domain.
WITH creations AS (
    SELECT DISTINCT domain, created_at, page_id FROM processed_events
    WHERE is_bot AND domain IS NOT NULL AND created_at IS NOT NULL AND page_id IS NOT NULL
),
windowed AS (
    SELECT domain, date_trunc('hour', created_at) - to_hours(unnest(range(6))) AS window_start FROM creations
)
SELECT window_start::VARCHAR AS time_start, (window_start + INTERVAL 6 HOUR)::VARCHAR AS time_end, domain,
    count(*) AS created_by_bots
FROM windowed
GROUP BY ALL
