-- The hour-bucketed table after the whole input log has been cleaned and stored.
SELECT strftime(created_at, '%Y-%m-%d-%H') AS date_hour, page_id::VARCHAR AS page_id,
    user_id::VARCHAR AS user_id, user_name, domain, page_title, created_at, is_bot
FROM input_events
WHERE is_complete AND created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, created_at, page_id ORDER BY logged_at DESC, log_partition DESC, log_offset DESC
) = 1
