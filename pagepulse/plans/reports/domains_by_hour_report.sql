-- One document of domain counts per hour of creation.
WITH counts AS (
    SELECT date_trunc('hour', created_at) AS hour_start, domain, count(*) AS pages
    FROM stored_pages WHERE domain IS NOT NULL GROUP BY ALL
)
SELECT hour_start::VARCHAR AS time_start, (hour_start + INTERVAL 1 HOUR)::VARCHAR AS time_end,
    list(map([domain], [pages]) ORDER BY domain) AS statistics
FROM counts
GROUP BY hour_start
