-- The rows of the four serving tables after the whole processed log.
WITH copies AS (
    SELECT 'pages_by_id' AS table_name, * FROM logged_by_id
    UNION ALL SELECT 'pages_by_user', * FROM logged_by_user
    UNION ALL SELECT 'pages_by_domain', * FROM logged_by_domain
    UNION ALL SELECT 'pages_by_time', * FROM logged_by_time
)
SELECT table_name, page_id, user_id, user_name, domain, page_title, created_at,
    CASE WHEN table_name = 'pages_by_time' THEN date_hour END AS date_hour,
    CASE WHEN table_name = 'pages_by_time' THEN is_bot END AS is_bot
FROM copies
