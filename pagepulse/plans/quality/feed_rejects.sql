-- The feed messages that intake skips.
SELECT message_id, reason, body AS payload FROM feed_events WHERE reason IS NOT NULL
