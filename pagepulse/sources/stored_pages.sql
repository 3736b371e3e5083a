-- The hour-bucketed table with its times in UTC.
SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at, written_at AT TIME ZONE 'UTC' AS written_at)
FROM pages_by_time
