-- The last processed record of each key of the by-domain table.
SELECT * FROM processed_events
WHERE domain IS NOT NULL AND created_at IS NOT NULL AND page_id IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY domain, created_at, page_id)
