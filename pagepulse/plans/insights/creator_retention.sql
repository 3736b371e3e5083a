-- Per day of first unflagged page, the users who are active on each later day.
WITH active AS (SELECT DISTINCT user_id, created_at::DATE AS activity_date FROM stored_pages WHERE is_bot IS NOT TRUE),
members AS (SELECT user_id, min(activity_date) AS cohort_date FROM active GROUP BY user_id),
cohorts AS (SELECT cohort_date, count(*) AS cohort_users FROM members GROUP BY cohort_date)
SELECT cohort_date, (activity_date - cohort_date)::INTEGER AS days_later, cohort_users, count(*) AS active_users,
    count(*) / cohort_users AS retention
FROM active JOIN members USING (user_id) JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_later, cohort_users
