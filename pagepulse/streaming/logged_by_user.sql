-- The last processed record of each key of the by-user table.
SELECT * FROM processed_events
WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND page_id IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY user_id, created_at, page_id)
