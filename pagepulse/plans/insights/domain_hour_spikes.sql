-- Hours with at least ten pages and five times the mean of the 24 before.
WITH per_user AS (
    SELECT domain, date_trunc('hour', created_at) AS hour_start, user_id, count(*) AS made
    FROM stored_pages WHERE domain IS NOT NULL GROUP BY ALL
)
SELECT domain, hour_start, sum(made)::BIGINT AS pages,
    coalesce(sum(sum(made)) OVER (
        PARTITION BY domain ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ), 0)::BIGINT AS previous_pages,
    first(user_id ORDER BY made DESC, user_id) AS top_user_id, max(made) AS top_user_pages
FROM per_user
GROUP BY domain, hour_start
QUALIFY pages >= 10 AND 24 * pages >= 5 * previous_pages
