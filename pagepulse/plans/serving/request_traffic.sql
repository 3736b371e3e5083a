-- Requests and distinct questions per endpoint and hour.
WITH questions AS (
    SELECT endpoint, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hour_start,
        user_id, domain, page_id, from_hour, to_hour, count(*) AS asked
    FROM api_requests
    GROUP BY ALL
)
SELECT endpoint, hour_start, sum(asked)::BIGINT AS requests, count(*) AS questions,
    max(asked) AS top_question_requests, sum(asked - 1) / sum(asked) AS repeat_share
FROM questions
GROUP BY ALL
