-- Overlapping appended batches leave every outbox row exactly once.
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
