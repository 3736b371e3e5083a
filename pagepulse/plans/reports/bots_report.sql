-- The bot document of the later window that has bot pages.
WITH counts AS (SELECT time_start, time_end, domain, count(*) AS pages FROM two_window_pages WHERE is_bot GROUP BY ALL)
SELECT time_start, time_end,
    list({'domain': domain, 'created_by_bots': pages} ORDER BY domain NULLS FIRST) AS statistics
FROM counts
GROUP BY ALL
ORDER BY time_start DESC
LIMIT 1
