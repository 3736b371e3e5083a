-- Every bucket of every distinct requested range.
SELECT first_hour, last_hour,
    strftime(unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)), '%Y-%m-%d-%H') AS date_hour
FROM (SELECT DISTINCT first_hour, last_hour FROM requested_ranges WHERE first_hour <= last_hour)
