-- One hour bucket in stored order.
SELECT row_number() OVER (ORDER BY user_id, created_at DESC, page_id) AS place,
    date_hour, page_id, user_id, user_name, domain, page_title, created_at, is_bot
FROM stored_pages
WHERE date_hour = '2024-12-01-14'
