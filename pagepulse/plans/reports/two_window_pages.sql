-- The pages of the windows that are due at 2024-12-01 15:20 and 16:20.
SELECT time_start, time_end, stored_pages.*
FROM (VALUES
    ('2024-12-01 08:00:00', '2024-12-01 14:00:00'),
    ('2024-12-01 09:00:00', '2024-12-01 15:00:00')
) AS windows (time_start, time_end)
JOIN stored_pages ON created_at >= time_start::TIMESTAMP AND created_at < time_end::TIMESTAMP
