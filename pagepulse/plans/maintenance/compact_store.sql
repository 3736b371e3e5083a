-- The by-user table, which neither compaction nor replays may change.
SELECT page_id, user_id, user_name, domain, page_title, created_at FROM logged_by_user
