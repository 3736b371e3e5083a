-- Bot pages per scheduled window and domain.
SELECT time_start, time_end, domain, count(*) AS count_bots FROM last_run_pages WHERE is_bot GROUP BY ALL
