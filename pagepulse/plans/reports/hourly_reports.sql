-- The three reports due at 2024-12-01 16:20.
WITH bounds AS (SELECT '2024-12-01 09:00:00' AS time_start, '2024-12-01 15:00:00' AS time_end),
inside AS (
    SELECT *
    FROM stored_pages JOIN bounds ON created_at >= time_start::TIMESTAMP AND created_at < time_end::TIMESTAMP
),
reports AS (
    SELECT 'domain_hour_stats' AS report, strftime(created_at, '%Y-%m-%d %H:00:00') AS time_start,
        strftime(created_at + INTERVAL 1 HOUR, '%Y-%m-%d %H:00:00') AS time_end, domain, count(*) AS pages
    FROM inside GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'bot_domain_stats' AS report, time_start, time_end, domain, count(*) AS pages
    FROM inside WHERE is_bot GROUP BY ALL
    UNION ALL BY NAME (
        SELECT 'top_users_stats' AS report, time_start, time_end, user_id, user_name, count(*) AS pages,
            coalesce(list(page_title ORDER BY page_title) FILTER (page_title IS NOT NULL), []) AS page_titles
        FROM inside GROUP BY ALL ORDER BY pages DESC, user_id, user_name NULLS FIRST LIMIT 20
    )
)
SELECT report, time_start, time_end, domain, user_id, user_name, pages, page_titles FROM reports
