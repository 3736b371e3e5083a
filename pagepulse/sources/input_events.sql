-- The records of the input log as raw events.
SELECT * FROM raw_events WHERE origin = 'log'
