-- Per hour of creation, the runs that cover it and the rows that they all missed.
WITH hourly AS (SELECT date_trunc('hour', created_at) AS hour_start, written_at FROM stored_pages),
coverage AS (
    SELECT hour_start, count(run_id) AS covering_runs, max(run_at) AS last_run_at
    FROM (SELECT DISTINCT hour_start FROM hourly)
    LEFT JOIN run_windows ON hour_start >= window_start AND hour_start < window_end
    GROUP BY hour_start
)
SELECT hour_start, count(*) AS stored_rows, covering_runs, last_run_at,
    count(*) FILTER (last_run_at IS NULL OR written_at > last_run_at) AS missed_rows
FROM hourly JOIN coverage USING (hour_start)
GROUP BY hour_start, covering_runs, last_run_at
