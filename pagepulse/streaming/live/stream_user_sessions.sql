-- Each user's creations, split at pauses of more than 30 minutes.
WITH pauses AS (
    SELECT user_id, created_at, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS pause
    FROM logged_by_user
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY created_at) AS session
    FROM pauses
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS pages
FROM numbered
GROUP BY user_id, session
