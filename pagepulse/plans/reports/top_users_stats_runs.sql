-- The top 20 creators of every scheduled window.
SELECT time_start, time_end,
    row_number() OVER (
        PARTITION BY time_start ORDER BY count(*) DESC, user_id, user_name NULLS FIRST
    )::INTEGER AS place,
    user_id, user_name, count(*) AS page_count,
    coalesce(list(page_title ORDER BY page_title) FILTER (page_title IS NOT NULL), []) AS page_titles
FROM last_run_pages
GROUP BY time_start, time_end, user_id, user_name
QUALIFY place <= 20
