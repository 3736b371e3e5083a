-- Each user or domain request with the pages that were visible, and those that existed but were not yet.
WITH writes AS (
    SELECT user_id, domain, created_at, page_id, written_at FROM stored_pages
    UNION ALL
    SELECT user_id, domain, created_at, page_id, logged_at FROM processed_events
    WHERE created_at IS NOT NULL AND page_id IS NOT NULL
),
pages AS (
    SELECT unnest(['pages_by_user', 'domain_count']) AS endpoint, unnest([user_id, domain]) AS owner,
        created_at, page_id, written_at
    FROM writes
),
visible AS (SELECT endpoint, owner, created_at, page_id, min(written_at) AS visible_at FROM pages GROUP BY ALL),
asked AS (
    SELECT request_id, endpoint, requested_at AT TIME ZONE 'UTC' AS asked_at,
        CASE endpoint WHEN 'pages_by_user' THEN user_id ELSE domain END AS owner
    FROM api_requests WHERE endpoint IN ('pages_by_user', 'domain_count')
)
SELECT request_id, endpoint,
    count(*) FILTER (visible_at <= asked_at) AS served_pages,
    count(*) FILTER (created_at <= asked_at AND visible_at > asked_at) AS missing_pages,
    max(visible_at) FILTER (created_at <= asked_at AND visible_at > asked_at) AS complete_at
FROM asked LEFT JOIN visible USING (endpoint, owner)
GROUP BY ALL
