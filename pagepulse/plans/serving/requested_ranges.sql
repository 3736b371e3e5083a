-- The hour-range requests with their ends as timestamps, null where one is not valid.
SELECT request_id,
    CASE WHEN regexp_full_match(from_hour, '\d{4}-\d\d?-\d\d?-([01]?\d|2[0-3])')
        THEN try_strptime(from_hour, '%Y-%m-%d-%H') END AS first_hour,
    CASE WHEN regexp_full_match(to_hour, '\d{4}-\d\d?-\d\d?-([01]?\d|2[0-3])')
        THEN try_strptime(to_hour, '%Y-%m-%d-%H') END AS last_hour
FROM api_requests
WHERE endpoint = 'time_range'
