-- Each request for a domain's count, with its answer.
WITH counts AS (SELECT domain, count(DISTINCT (created_at, page_id)) AS creations FROM stored_pages GROUP BY domain)
SELECT request_id, domain, coalesce(creations, 0) AS page_count
FROM api_requests LEFT JOIN counts USING (domain)
WHERE endpoint = 'domain_count'
