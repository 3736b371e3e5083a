-- Titles with several page ids on one domain.
SELECT domain, page_title, count(DISTINCT page_id) AS creations, count(DISTINCT user_id) AS creators,
    first(user_id ORDER BY created_at, user_id) AS first_user_id,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM stored_pages
WHERE domain IS NOT NULL AND page_title <> ''
GROUP BY domain, page_title
HAVING creations > 1
