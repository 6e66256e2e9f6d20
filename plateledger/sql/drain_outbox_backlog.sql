-- Outbox drained in id batches of 20,000.
SELECT CAST(b + 1 AS INTEGER) AS batch_no, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 20000 AS b FROM bonus_outbox)
GROUP BY b
