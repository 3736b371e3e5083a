-- The by-id table after the processed log, with each page's outcome.
SELECT page_id, later.user_id, later.user_name, later.domain, later.page_title, later.created_at,
    CASE
        WHEN kept.written_at IS NULL THEN 'inserted'
        WHEN (later.user_id, later.user_name, later.domain, later.page_title, later.created_at) IS NOT DISTINCT FROM
            (kept.user_id, kept.user_name, kept.domain, kept.page_title, kept.created_at) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM logged_by_id AS later LEFT JOIN stored_pages_by_id AS kept USING (page_id)
UNION ALL
SELECT page_id, user_id, user_name, domain, page_title, created_at, 'kept'
FROM stored_pages_by_id ANTI JOIN logged_by_id USING (page_id)
