-- Per day of creation and hours since the end of a row's hour, the rows that arrive and those still missing.
WITH waits AS (
    SELECT created_at::DATE AS activity_date, greatest(date_diff('hour', created_at, written_at), 0) AS wait_hours,
        count(*) AS new_rows
    FROM stored_pages
    GROUP BY ALL
)
SELECT *,
    (sum(new_rows) OVER whole_day - sum(new_rows) OVER so_far)::BIGINT AS missing_rows,
    sum(new_rows) OVER so_far / sum(new_rows) OVER whole_day AS completeness
FROM waits
WINDOW whole_day AS (PARTITION BY activity_date), so_far AS (PARTITION BY activity_date ORDER BY wait_hours)
