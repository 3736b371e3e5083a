-- Each processed record and serving table whose key it leaves null.
WITH verdicts AS (
    SELECT log_partition, log_offset,
        unnest(['pages_by_id', 'pages_by_user', 'pages_by_domain', 'pages_by_time']) AS table_name,
        unnest([
            list_where(['page_id'], [page_id IS NULL]),
            list_where(['user_id', 'created_at', 'page_id'], [user_id IS NULL, created_at IS NULL, page_id IS NULL]),
            list_where(['domain', 'created_at', 'page_id'], [domain IS NULL, created_at IS NULL, page_id IS NULL]),
            list_where(
                ['date_hour', 'user_id', 'created_at', 'page_id'],
                [date_hour IS NULL, user_id IS NULL, created_at IS NULL, page_id IS NULL]
            )
        ]) AS null_columns
    FROM processed_events
)
SELECT * FROM verdicts WHERE len(null_columns) > 0
