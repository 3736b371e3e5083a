-- Each day's top 20 creators under their latest names.
WITH days AS (
    SELECT created_at::DATE AS activity_date, user_id, count(*) AS pages,
        last(user_name ORDER BY created_at, position) AS user_name
    FROM logged_by_user
    GROUP BY ALL
)
SELECT activity_date, row_number() OVER (PARTITION BY activity_date ORDER BY pages DESC, user_id)::INTEGER AS place,
    user_id, user_name, pages
FROM days
QUALIFY place <= 20
