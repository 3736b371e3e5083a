-- One summary per creator.
WITH counted AS (SELECT *, count(domain) OVER (PARTITION BY user_id, domain) AS domain_pages FROM stored_pages)
SELECT user_id,
    last(user_name ORDER BY created_at, page_id, date_hour) FILTER (user_name IS NOT NULL) AS user_name,
    count(*) AS pages, count(*) FILTER (is_bot) AS bot_pages,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at,
    count(DISTINCT created_at::DATE) AS active_days, count(DISTINCT domain) AS domains,
    first(domain ORDER BY domain_pages DESC, domain) AS main_domain
FROM counted
GROUP BY user_id
