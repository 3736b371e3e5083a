-- Each hour-range request with its status, hours and pages.
WITH totals AS (
    SELECT first_hour, last_hour, count(DISTINCT date_hour) AS hours, count(page_id) AS stored
    FROM requested_hours LEFT JOIN pages_by_time USING (date_hour)
    GROUP BY ALL
)
SELECT request_id,
    CASE WHEN first_hour <= last_hour THEN 'ok' WHEN first_hour > last_hour THEN 'empty' ELSE 'invalid' END AS status,
    CASE WHEN status <> 'invalid' THEN coalesce(hours, 0) END AS hour_count,
    CASE WHEN status <> 'invalid' THEN coalesce(stored, 0) END AS pages
FROM requested_ranges LEFT JOIN totals USING (first_hour, last_hour)
