-- Each usable raw record with the delay of its first match within 15 minutes.
WITH matched AS (
    SELECT raw.log_partition, raw.log_offset,
        min(epoch_us(clean.logged_at) - epoch_us(raw.logged_at))
            FILTER (clean.logged_at BETWEEN raw.logged_at AND raw.logged_at + INTERVAL 15 MINUTE) AS delay_us
    FROM input_events AS raw
    LEFT JOIN processed_events AS clean
        ON clean.domain = raw.domain AND clean.created_at = raw.created_at
        AND clean.page_id = raw.page_id::VARCHAR AND clean.user_id = raw.user_id::VARCHAR
    WHERE raw.is_complete AND raw.created_at IS NOT NULL
    GROUP BY raw.log_partition, raw.log_offset
)
SELECT log_partition, log_offset, CASE WHEN delay_us IS NULL THEN 'overdue' ELSE 'delivered' END AS status, delay_us
FROM matched
