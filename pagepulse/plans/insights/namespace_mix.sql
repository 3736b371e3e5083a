-- Pages per domain and kind of page.
SELECT domain,
    CASE
        WHEN regexp_matches(page_title, '^(Talk|User|User_talk|Category|File|Template|Draft):')
            THEN split_part(page_title, ':', 1)
        WHEN page_title IS NOT NULL THEN 'Main'
    END AS title_namespace,
    count(*) AS pages, count(*) FILTER (is_bot) AS bot_pages,
    count(*) / sum(count(*)) OVER (PARTITION BY domain) AS domain_share
FROM pages_by_time
GROUP BY domain, title_namespace
