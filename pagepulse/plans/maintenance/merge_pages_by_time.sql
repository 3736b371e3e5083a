-- Per bucket, what the processed log does to the hour-bucketed table.
WITH compared AS (
    SELECT date_hour, kept.written_at IS NOT NULL AS is_stored, later.position IS NOT NULL AS is_logged,
        (later.user_name, later.domain, later.page_title, later.is_bot) IS NOT DISTINCT FROM
            (kept.user_name, kept.domain, kept.page_title, kept.is_bot) AS is_equal
    FROM stored_pages AS kept FULL JOIN logged_by_time AS later USING (date_hour, user_id, created_at, page_id)
)
SELECT date_hour,
    count(*) FILTER (is_stored) AS rows_before,
    count(*) FILTER (NOT is_stored) AS inserted,
    count(*) FILTER (is_stored AND is_logged AND NOT is_equal) AS updated,
    count(*) FILTER (is_stored AND is_logged AND is_equal) AS unchanged,
    count(*) AS rows_after
FROM compared
GROUP BY date_hour
