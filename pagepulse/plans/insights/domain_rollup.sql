-- Daily totals at four grains.
WITH grouped AS (
    SELECT created_at::DATE AS activity_date, user_id, is_bot, unnest(['domain', 'language', 'family', 'all']) AS grain,
        unnest([domain, string_split(domain, '.')[1], string_split(domain, '.')[2], NULL]) AS group_name
    FROM stored_pages
)
SELECT activity_date, grain, group_name, count(*) AS pages, count(DISTINCT user_id) AS creators,
    count(*) FILTER (is_bot) AS bot_pages, bot_pages / nullif(count(is_bot), 0) AS bot_share
FROM grouped
GROUP BY activity_date, grain, group_name
