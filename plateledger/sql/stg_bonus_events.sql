-- The staged outbox after all runs: every source row unchanged.
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
