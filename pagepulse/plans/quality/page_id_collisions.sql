-- Page ids that several domains use.
WITH uses AS (SELECT DISTINCT page_id, domain FROM pages_by_time WHERE domain IS NOT NULL)
SELECT page_id, list(uses.domain ORDER BY uses.domain) AS domains, served.domain AS served_domain,
    count(*) FILTER (uses.domain IS DISTINCT FROM served.domain) AS hidden_domains
FROM uses LEFT JOIN pages_by_id AS served USING (page_id)
GROUP BY page_id, served.domain
HAVING count(*) > 1
