-- The top-creators document of the later window that has pages.
WITH leaders AS (
    SELECT time_start, time_end, user_id, user_name, count(*) AS total,
        coalesce(list(page_title ORDER BY page_title) FILTER (page_title IS NOT NULL), []) AS page_titles,
        row_number() OVER (PARTITION BY time_start ORDER BY count(*) DESC, user_id, user_name NULLS FIRST) AS place
    FROM two_window_pages
    GROUP BY time_start, time_end, user_id, user_name
    QUALIFY place <= 20
)
SELECT time_start, time_end, list(struct_pack(user_id, user_name, page_titles, total) ORDER BY place) AS top_users
FROM leaders
GROUP BY ALL
ORDER BY time_start DESC
LIMIT 1
