-- Topics that several domains took up.
WITH take_ups AS (
    SELECT replace(lower(page_title), ' ', '_') AS topic, domain, min(created_at) AS taken_at,
        min(min(created_at)) OVER (PARTITION BY topic) AS first_created_at
    FROM lowered_titles
    WHERE domain IS NOT NULL AND page_title <> ''
    GROUP BY topic, domain
)
SELECT topic, count(*) AS domains, first(domain ORDER BY taken_at, domain) AS first_domain, first_created_at,
    count(*) FILTER (taken_at < first_created_at + INTERVAL 24 HOUR) AS domains_in_first_day
FROM take_ups
GROUP BY topic, first_created_at
HAVING domains > 1
