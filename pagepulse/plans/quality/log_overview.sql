-- Size, range and busiest key of every log partition.
WITH counted AS (
    SELECT *, count(msg_key) OVER (PARTITION BY log_name, log_partition, msg_key) AS key_records FROM both_logs
)
SELECT log_name, log_partition, count(*) AS records, count(*) - count(msg_value) AS null_values,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset, max(logged_at) AS last_logged_at,
    count(DISTINCT msg_key) AS distinct_keys,
    first(msg_key ORDER BY key_records DESC, msg_key) AS top_key, max(key_records) AS top_key_records
FROM counted
GROUP BY ALL
