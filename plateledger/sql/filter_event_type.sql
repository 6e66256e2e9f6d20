-- Outbox events of the bonus transaction type.
SELECT id, event_ts, event_value FROM bonus_outbox WHERE event_type = 'bonus_transaction'
