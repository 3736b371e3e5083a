-- Each unbroken run of a user's name.
WITH marked AS (
    SELECT *, user_name IS DISTINCT FROM lag(user_name) OVER (
        PARTITION BY user_id ORDER BY created_at, page_id, date_hour
    ) AS is_rename
    FROM stored_pages
    WHERE user_name IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (is_rename) OVER (PARTITION BY user_id ORDER BY created_at, page_id, date_hour) AS name_number
    FROM marked
)
SELECT user_id, name_number, user_name, min(created_at) AS valid_from,
    lead(min(created_at)) OVER (PARTITION BY user_id ORDER BY name_number) AS valid_until, count(*) AS pages
FROM numbered
GROUP BY user_id, name_number, user_name
