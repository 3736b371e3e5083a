-- The first ten records of every log partition.
SELECT log_name, log_partition,
    row_number() OVER (PARTITION BY log_name, log_partition ORDER BY log_offset)::INTEGER AS place,
    log_offset, logged_at, msg_key, msg_value
FROM both_logs
QUALIFY place <= 10
