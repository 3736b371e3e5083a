-- Page ids on which the two stored tables disagree.
WITH expected AS (
    SELECT * FROM stored_pages
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY written_at DESC, created_at DESC, user_id DESC, date_hour DESC
    ) = 1
),
compared AS (
    SELECT page_id,
        CASE
            WHEN served.written_at IS NULL THEN 'missing_by_id'
            WHEN expected.written_at IS NULL THEN 'missing_by_time'
            ELSE 'differs'
        END AS problem,
        list_where(['user_id', 'user_name', 'domain', 'page_title', 'created_at'], [
            expected.user_id IS DISTINCT FROM served.user_id,
            expected.user_name IS DISTINCT FROM served.user_name,
            expected.domain IS DISTINCT FROM served.domain,
            expected.page_title IS DISTINCT FROM served.page_title,
            expected.created_at IS DISTINCT FROM served.created_at
        ]) AS unequal
    FROM expected FULL JOIN stored_pages_by_id AS served USING (page_id)
)
SELECT page_id, problem, CASE WHEN problem = 'differs' THEN unequal ELSE [] END AS differing
FROM compared
WHERE problem <> 'differs' OR len(unequal) > 0
