-- Per domain, the feed messages that pass each stage.
SELECT domain, count(*) AS received,
    count(*) FILTER (reason IS NULL) AS admitted,
    count(*) FILTER (reason IS NULL AND is_complete) AS cleaned,
    count(created_at) FILTER (reason IS NULL AND is_complete) AS storable,
    count(DISTINCT (created_at, page_id)) FILTER (reason IS NULL AND is_complete AND created_at IS NOT NULL) AS stored
FROM feed_events
GROUP BY domain
