-- Each scheduled run with its window, and its turn among all runs.
SELECT run_id, started_at AT TIME ZONE 'UTC' AS run_at,
    date_trunc('hour', run_at) - INTERVAL 7 HOUR AS window_start,
    date_trunc('hour', run_at) - INTERVAL 1 HOUR AS window_end,
    row_number() OVER (ORDER BY started_at, run_id) AS turn
FROM report_runs
