-- Each creation once, in the bucket of its UTC hour, with its last written values.
WITH judged AS (SELECT *, strftime(created_at, '%Y-%m-%d-%H') AS true_hour FROM stored_pages)
SELECT true_hour AS date_hour, user_id, created_at, page_id, user_name, domain, page_title, is_bot, written_at,
    CASE
        WHEN bool_and(judged.date_hour = true_hour) OVER creation THEN 'kept'
        WHEN bool_or(judged.date_hour = true_hour) OVER creation THEN 'merged'
        ELSE 'moved'
    END AS outcome
FROM judged
WINDOW creation AS (PARTITION BY user_id, created_at, page_id)
QUALIFY row_number() OVER (creation ORDER BY written_at DESC, judged.date_hour DESC) = 1
