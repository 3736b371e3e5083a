-- Each requested user's creations, newest first.
WITH creations AS (
    SELECT * FROM stored_pages
    WHERE user_id IN (SELECT user_id FROM api_requests WHERE endpoint = 'pages_by_user')
    QUALIFY row_number() OVER (PARTITION BY user_id, created_at, page_id ORDER BY written_at DESC, date_hour DESC) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, page_id) AS place,
    page_id, user_name, domain, page_title, created_at
FROM creations
