-- Each processed record and promise that it breaks.
SELECT log_partition, log_offset,
    unnest(CASE WHEN doc IS NULL THEN ['not_object'] ELSE list_where(
        ['missing_field', 'no_time', 'wrong_hour', 'wrong_key'],
        [
            (page_id || page_title || user_name || user_id || domain) IS NULL,
            created_at IS NULL,
            created_at IS NOT NULL AND date_hour IS DISTINCT FROM strftime(created_at, '%Y-%m-%d-%H'),
            user_id IS NOT NULL AND msg_key IS DISTINCT FROM sha256(user_id)
        ]
    ) END) AS problem
FROM processed_events
