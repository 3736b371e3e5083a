-- The unbroken runs of a known bot flag, for the users who have more than one.
WITH compared AS (
    SELECT *, is_bot IS DISTINCT FROM lag(is_bot) OVER timeline AS is_change
    FROM stored_pages
    WHERE is_bot IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY created_at, page_id, date_hour)
),
numbered AS (
    SELECT *, count_if(is_change) OVER timeline::BIGINT AS flag_number
    FROM compared
    WINDOW timeline AS (PARTITION BY user_id ORDER BY created_at, page_id, date_hour)
),
runs AS (
    SELECT user_id, flag_number, is_bot, min(created_at) AS valid_from, count(*) AS pages FROM numbered GROUP BY ALL
)
SELECT user_id, flag_number, is_bot, valid_from,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY flag_number) AS valid_until, pages
FROM runs
QUALIFY count(*) OVER (PARTITION BY user_id) > 1
