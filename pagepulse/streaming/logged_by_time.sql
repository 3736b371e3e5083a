-- The last processed record of each key of the hour-bucketed table.
SELECT * FROM processed_events
WHERE date_hour IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL AND page_id IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY date_hour, user_id, created_at, page_id)
