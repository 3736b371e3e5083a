-- Every domain that has a page.
SELECT DISTINCT domain FROM pages_by_time WHERE domain IS NOT NULL
