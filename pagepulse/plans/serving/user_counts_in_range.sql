-- Each user's pages in five hour buckets.
SELECT '2024-12-01-10' AS from_hour, '2024-12-01-14' AS to_hour, user_id,
    first(user_name ORDER BY date_hour, created_at DESC, page_id) AS user_name, count(*) AS page_count
FROM stored_pages
WHERE date_hour IN ('2024-12-01-10', '2024-12-01-11', '2024-12-01-12', '2024-12-01-13', '2024-12-01-14')
GROUP BY user_id
