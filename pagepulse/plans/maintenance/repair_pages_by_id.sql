-- The last written hour-bucketed row of each page id that the by-id table lacks or has in an older form.
WITH latest AS (
    SELECT * FROM stored_pages
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY written_at DESC, created_at DESC, user_id DESC, date_hour DESC
    ) = 1
)
SELECT filed.page_id, filed.user_id, filed.user_name, filed.domain, filed.page_title, filed.created_at,
    CASE WHEN served.page_id IS NULL THEN 'added' ELSE 'refreshed' END AS repair
FROM latest AS filed
LEFT JOIN stored_pages_by_id AS served ON served.page_id = filed.page_id
WHERE served.page_id IS NULL OR (
    filed.written_at > served.written_at
    AND (filed.user_id, filed.user_name, filed.domain, filed.page_title, filed.created_at)
        IS DISTINCT FROM (served.user_id, served.user_name, served.domain, served.page_title, served.created_at)
)
