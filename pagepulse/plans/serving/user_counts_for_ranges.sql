-- Each user's pages in every distinct requested range.
SELECT strftime(first_hour, '%Y-%m-%d-%H') AS from_hour, strftime(last_hour, '%Y-%m-%d-%H') AS to_hour, user_id,
    first(user_name ORDER BY date_hour, created_at DESC, page_id) AS user_name, count(*) AS page_count
FROM requested_hours JOIN stored_pages USING (date_hour)
GROUP BY ALL
