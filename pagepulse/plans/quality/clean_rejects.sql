-- The raw records that the cleaner drops.
SELECT log_partition, log_offset, CASE WHEN doc IS NULL THEN 'not_object' ELSE 'incomplete' END AS reason,
    list_where(
        ['page_id', 'page_title', 'user_name', 'user_id', 'domain', 'created_at'],
        [page_id IS NULL, page_title IS NULL, user_name IS NULL, user_id IS NULL, domain IS NULL, time_text IS NULL]
    ) AS missing_fields,
    domain
FROM input_events
WHERE NOT is_complete
