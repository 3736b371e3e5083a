-- Percentiles of the time from creation to storage, read off each hour's sorted lags.
WITH hours AS (
    SELECT date_trunc('hour', written_at) AS hour_start, count(*) AS n,
        list_sort(list(epoch_us(written_at) - epoch_us(created_at))) AS lags,
        count(*) FILTER (written_at > created_at + INTERVAL 1 HOUR) AS late_rows,
        count(*) FILTER (written_at < created_at) AS early_rows
    FROM stored_pages
    GROUP BY ALL
)
SELECT hour_start, n AS written_rows, lags[(50 * n + 99) // 100] AS p50_us, lags[(95 * n + 99) // 100] AS p95_us,
    lags[(99 * n + 99) // 100] AS p99_us, lags[n] AS max_us, late_rows, early_rows
FROM hours
