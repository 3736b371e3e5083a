-- Distinct creations per hour and domain.
SELECT date_trunc('hour', created_at) AS hour_start, domain, count(*) AS pages FROM logged_by_domain GROUP BY ALL
