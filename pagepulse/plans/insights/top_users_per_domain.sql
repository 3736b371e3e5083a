-- The top 20 creators of every domain and day, with their place the day before.
WITH places AS (
    SELECT created_at::DATE AS activity_date, domain, user_id, count(*) AS pages,
        row_number() OVER (PARTITION BY activity_date, domain ORDER BY count(*) DESC, user_id) AS place
    FROM stored_pages
    WHERE domain IS NOT NULL
    GROUP BY activity_date, domain, user_id
)
SELECT today.activity_date, today.domain, today.place, today.user_id, today.pages, yesterday.place AS previous_place
FROM places AS today
LEFT JOIN places AS yesterday
    ON yesterday.activity_date = today.activity_date - 1
    AND yesterday.domain = today.domain AND yesterday.user_id = today.user_id
WHERE today.place <= 20
