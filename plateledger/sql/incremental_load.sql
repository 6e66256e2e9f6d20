-- The target after one run of 20,000 ids.
SELECT id, event_ts, event_type, event_value FROM (SELECT * FROM bonus_outbox ORDER BY id LIMIT 20000)
