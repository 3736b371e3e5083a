-- Users connected through common titles. Each takes on its neighbours' least label until none changes.
WITH RECURSIVE creations AS (
    SELECT DISTINCT domain, page_title, user_id FROM pages_by_time WHERE is_bot IS NOT TRUE AND page_title <> ''
),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS neighbour
    FROM creations AS a JOIN creations AS b USING (domain, page_title)
    WHERE a.user_id <> b.user_id
),
rings (user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT links.neighbour, min(changed.ring_id)
    FROM rings AS changed
    JOIN links USING (user_id)
    JOIN recurring.rings AS known ON known.user_id = links.neighbour
    WHERE changed.ring_id < known.ring_id
    GROUP BY links.neighbour
)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size FROM rings
