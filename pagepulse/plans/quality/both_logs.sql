-- The records of both logs under the log's name.
SELECT * REPLACE (logged_at AT TIME ZONE 'UTC' AS logged_at)
FROM (
    SELECT 'input_log' AS log_name, * FROM input_log
    UNION ALL BY NAME
    SELECT 'processed_log' AS log_name, * FROM processed_log
)
