-- Each day's 20 fastest-rising words in unflagged titles.
WITH words AS (
    SELECT created_at::DATE AS activity_date,
        unnest(list_distinct(regexp_extract_all(lower(regexp_replace(page_title, '^[^:]*:', '')), '[\pL\pM]+'))) AS word
    FROM lowered_titles
    WHERE is_bot IS NOT TRUE
),
counts AS (SELECT activity_date, word, count(*) AS pages FROM words GROUP BY ALL),
compared AS (
    SELECT today.*, coalesce(yesterday.pages, 0) AS previous_pages
    FROM counts AS today
    LEFT JOIN counts AS yesterday ON yesterday.word = today.word AND yesterday.activity_date = today.activity_date - 1
)
SELECT activity_date,
    row_number() OVER (PARTITION BY activity_date ORDER BY pages - previous_pages DESC, word)::INTEGER AS place,
    word, pages, previous_pages
FROM compared
WHERE pages > previous_pages
QUALIFY place <= 20
