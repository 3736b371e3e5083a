-- The by-user table, numbered in stored order, from the last written row of each creation.
WITH winners AS (
    SELECT * FROM stored_pages
    QUALIFY row_number() OVER (PARTITION BY user_id, created_at, page_id ORDER BY written_at DESC, date_hour DESC) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, page_id) AS place,
    created_at, page_id, user_name, domain, page_title
FROM winners
