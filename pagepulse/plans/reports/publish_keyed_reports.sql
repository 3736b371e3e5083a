-- The rows that the keyed report tables serve after all scheduled runs.
WITH hours AS (SELECT *, strptime(date_hour, '%Y-%m-%d-%H') AS hour FROM domain_hour_stats_runs),
reports AS (
    SELECT 'domain_hour_stats' AS report, hour::VARCHAR AS time_start, (hour + INTERVAL 1 HOUR)::VARCHAR AS time_end,
        domain, count_pages AS pages
    FROM hours WHERE domain IS NOT NULL
    UNION ALL BY NAME
    SELECT 'bot_domain_stats' AS report, time_start, time_end, domain, count_bots AS pages
    FROM bot_domain_stats_runs WHERE domain IS NOT NULL
    UNION ALL BY NAME
    SELECT 'top_users_stats' AS report, time_start, time_end, user_id, user_name, page_count AS pages, page_titles
    FROM top_users_stats_runs
    QUALIFY row_number() OVER (PARTITION BY time_start, page_count, user_id ORDER BY user_name NULLS FIRST) = 1
)
SELECT report, time_start, time_end, domain, user_id, user_name, pages, page_titles FROM reports
