-- Every run's counts, of which the last written one of each hour and domain stays.
SELECT strftime(created_at, '%Y-%m-%d-%H') AS date_hour, domain, count(*) AS count_pages, run_id
FROM run_windows
JOIN (SELECT * EXCLUDE (date_hour) FROM stored_pages)
    ON created_at >= window_start AND created_at < window_end AND written_at <= run_at
GROUP BY date_hour, domain, run_id, turn
QUALIFY turn = max(turn) OVER (PARTITION BY date_hour, domain)
