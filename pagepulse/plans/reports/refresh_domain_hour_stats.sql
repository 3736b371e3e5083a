-- The counts per bucket and domain that differ once the processed log is merged in.
WITH versions AS (
    SELECT date_hour, domain, 'old' AS state FROM stored_pages
    UNION ALL SELECT date_hour, domain, 'new' FROM logged_by_time
    UNION ALL SELECT date_hour, domain, 'new'
    FROM stored_pages ANTI JOIN logged_by_time USING (date_hour, user_id, created_at, page_id)
)
SELECT date_hour, domain, count(*) FILTER (state = 'old') AS old_count, count(*) FILTER (state = 'new') AS new_count
FROM versions
GROUP BY ALL
HAVING old_count <> new_count
