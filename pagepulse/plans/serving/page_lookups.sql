-- Each request for a stored page, with that page.
SELECT request_id, page_id, page.user_id, page.user_name, page.domain, page.page_title, page.created_at
FROM api_requests JOIN stored_pages_by_id AS page USING (page_id)
WHERE endpoint = 'page_by_id'
