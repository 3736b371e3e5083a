-- The events that the cleaner publishes.
SELECT sha256(user_id::VARCHAR) AS msg_key, page_id, page_title, user_name, user_id, is_bot, domain,
    time_text AS created_at, strftime(input_events.created_at, '%Y-%m-%d-%H') AS date_hour
FROM input_events
WHERE is_complete
