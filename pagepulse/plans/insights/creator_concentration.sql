-- Per domain, how unevenly its creators share its pages.
WITH per_user AS (SELECT domain, user_id, count(*) AS made FROM pages_by_time WHERE domain IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(made) OVER busiest AS so_far,
        count(*) OVER (PARTITION BY domain) AS creators, sum(made) OVER (PARTITION BY domain)::BIGINT AS pages
    FROM per_user
    WINDOW busiest AS (PARTITION BY domain ORDER BY made DESC, user_id)
)
SELECT domain, creators, pages, max(made) / pages AS top_share,
    min(place) FILTER (2 * so_far >= pages) AS half_creators,
    sum(made * (creators + 1 - 2 * place)) / creators / pages AS gini
FROM ranked
GROUP BY domain, creators, pages
