-- Each readable bonus transaction's order: resolved when a final-status write of it exists.
SELECT id AS event_id, json_extract_string(event_value, '$.order_id') AS order_key,
       CASE WHEN json_extract_string(event_value, '$.order_id') IN
                 (SELECT _id FROM order_docs WHERE final_status IN ('CLOSED', 'CANCELLED'))
            THEN 'resolved' ELSE 'skipped' END AS status
FROM bonus_outbox
WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
  AND json_type(event_value, '$.order_id') = 'VARCHAR'
