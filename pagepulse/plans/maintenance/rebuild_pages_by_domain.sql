-- The stored pages keyed by domain, in that table's order.
WITH winners AS (
    SELECT * FROM stored_pages
    WHERE domain IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY domain, created_at, page_id ORDER BY written_at DESC, date_hour DESC, user_id DESC
    ) = 1
)
SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY created_at DESC, page_id) AS place,
    created_at, page_id, user_id, user_name, page_title
FROM winners
