-- The first 20,000-id batch after the initial cursor and the cursor it leads to.
SELECT count(*) AS batch_rows, coalesce(max(id), -1) AS next_cursor
FROM (SELECT id FROM bonus_outbox WHERE id > -1 ORDER BY id LIMIT 20000)
