-- Gaps of more than five minutes in a log, and the records of the five minutes after each.
WITH silences AS (
    SELECT log_name, lag(logged_at) OVER (PARTITION BY log_name ORDER BY logged_at) AS silent_from,
        logged_at AS silent_until
    FROM both_logs
    QUALIFY silent_until - silent_from > INTERVAL 5 MINUTE
)
SELECT log_name, silent_from, silent_until, count(*) AS records_after
FROM silences JOIN both_logs USING (log_name)
WHERE logged_at >= silent_until AND logged_at < silent_until + INTERVAL 5 MINUTE
GROUP BY ALL
