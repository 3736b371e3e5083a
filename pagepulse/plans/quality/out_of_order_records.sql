-- Processed records whose event is older than an earlier one of the same key.
SELECT log_partition, log_offset, msg_key, created_at,
    epoch_ms(max(created_at) OVER (PARTITION BY msg_key ORDER BY position)) - epoch_ms(created_at) AS behind_ms
FROM processed_events
WHERE msg_key IS NOT NULL AND created_at IS NOT NULL
QUALIFY behind_ms > 0
