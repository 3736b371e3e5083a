-- Users with ten unflagged pages within ten minutes.
WITH bursts AS (
    SELECT user_id, created_at, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(created_at) RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW
    ) AS burst
    FROM stored_pages
    WHERE is_bot IS NOT TRUE
)
SELECT user_id, max(burst) AS peak_pages, first(created_at ORDER BY burst DESC, created_at) AS peak_at,
    count(*) AS burst_rows
FROM bursts
WHERE burst >= 10
GROUP BY user_id
