-- The answers to all distinct lookups, each from the table that is keyed for it.
WITH questions AS (
    SELECT DISTINCT endpoint,
        CASE endpoint WHEN 'page_by_id' THEN page_id WHEN 'pages_by_user' THEN user_id WHEN 'domain_count' THEN domain
        END AS lookup_key
    FROM api_requests
),
answers AS (
    SELECT *, 1 AS place FROM questions JOIN logged_by_id ON endpoint = 'page_by_id' AND lookup_key = page_id
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, page_id) AS place
    FROM questions JOIN logged_by_user ON endpoint = 'pages_by_user' AND lookup_key = user_id
    UNION ALL BY NAME
    SELECT *, 1 AS place, (SELECT count(*) FROM logged_by_domain WHERE domain = lookup_key) AS page_count
    FROM questions WHERE endpoint = 'domain_count' AND lookup_key IS NOT NULL
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY domain) AS place
    FROM questions JOIN (SELECT DISTINCT domain FROM logged_by_domain) ON endpoint = 'domains'
)
SELECT endpoint, lookup_key, place, page_id, user_id, user_name, domain, page_title, created_at, page_count FROM answers
