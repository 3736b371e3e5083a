-- The first record of each event id, and every record without one.
SELECT log_partition, log_offset, nullif(event_id, '') AS event_id, logged_at, page_title
FROM input_events
QUALIFY coalesce(input_events.event_id, '') = ''
    OR row_number() OVER (PARTITION BY input_events.event_id ORDER BY logged_at, log_partition, log_offset) = 1
