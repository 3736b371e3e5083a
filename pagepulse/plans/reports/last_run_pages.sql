-- The pages that the last run of each window sees.
WITH last_runs AS (SELECT * FROM run_windows QUALIFY turn = max(turn) OVER (PARTITION BY window_start))
SELECT window_start::VARCHAR AS time_start, window_end::VARCHAR AS time_end, stored_pages.*
FROM last_runs
JOIN stored_pages ON created_at >= window_start AND created_at < window_end AND written_at <= run_at
