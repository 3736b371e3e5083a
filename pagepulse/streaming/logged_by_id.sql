-- The last processed record of each page id.
SELECT * FROM processed_events
WHERE page_id IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY page_id)
