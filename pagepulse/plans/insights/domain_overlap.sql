-- Pairs of domains with common creators.
WITH members AS (
    SELECT domain, user_id, count(*) OVER (PARTITION BY domain) AS creators
    FROM pages_by_time WHERE domain IS NOT NULL GROUP BY domain, user_id
)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_creators,
    count(*) / (a.creators + b.creators - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.creators, b.creators
