-- The last input record, cleaned, of each complete event that the processed log lacks.
SELECT log_partition, log_offset, sha256(user_id::VARCHAR) AS msg_key, page_id, page_title, user_name, user_id,
    is_bot, domain, time_text AS created_at, strftime(raw.created_at, '%Y-%m-%d-%H') AS date_hour
FROM input_events AS raw
WHERE is_complete AND NOT EXISTS (
    SELECT 1 FROM processed_events AS clean
    WHERE clean.domain = raw.domain AND clean.page_id = raw.page_id::VARCHAR AND clean.user_id = raw.user_id::VARCHAR
        AND clean.created_at IS NOT DISTINCT FROM raw.created_at
)
QUALIFY row_number() OVER (
    PARTITION BY domain, page_id, user_id, raw.created_at ORDER BY logged_at DESC, log_partition DESC, log_offset DESC
) = 1
