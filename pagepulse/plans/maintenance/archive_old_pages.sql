-- Per table and hour, the rows that stay and those that are archived at a cutoff of 2024-11-28 12:00.
WITH aged AS (
    SELECT 'pages_by_time' AS table_name, created_at AS age_time FROM stored_pages
    UNION ALL
    SELECT 'pages_by_id', coalesce(created_at, written_at) FROM stored_pages_by_id
)
SELECT table_name, date_trunc('hour', age_time) AS hour_start,
    count(*) FILTER (age_time >= '2024-11-28 12:00') AS live_rows,
    count(*) FILTER (age_time < '2024-11-28 12:00') AS archived_rows
FROM aged
GROUP BY ALL
