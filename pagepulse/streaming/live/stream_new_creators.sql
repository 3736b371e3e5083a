-- The first page of each streamed user whom the store lacks.
SELECT user_id, user_name, domain, page_id, page_title, created_at
FROM processed_events ANTI JOIN pages_by_time USING (user_id)
WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, position) = 1
