-- The first ten rows of both stored tables.
SELECT 'pages_by_id' AS table_name, row_number() OVER (ORDER BY page_id)::INTEGER AS place,
    NULL::VARCHAR AS date_hour, page_id, user_id, user_name, domain, page_title, created_at
FROM stored_pages_by_id
QUALIFY place <= 10
UNION ALL
SELECT 'pages_by_time', row_number() OVER (ORDER BY date_hour, user_id, created_at DESC, page_id)::INTEGER AS place,
    date_hour, page_id, user_id, user_name, domain, page_title, created_at
FROM stored_pages
QUALIFY place <= 10
