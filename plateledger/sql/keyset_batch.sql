-- The first 10,000 final-status writes after 2022-01-01 by update_ts, plus every write tied with the last.
WITH c AS (SELECT _id, update_ts FROM order_docs
           WHERE final_status IN ('CLOSED', 'CANCELLED') AND update_ts > TIMESTAMP '2022-01-01 00:00:00'),
     bound AS (SELECT max(update_ts) AS hi FROM (SELECT update_ts FROM c ORDER BY update_ts LIMIT 10000))
SELECT _id, update_ts FROM c, bound WHERE update_ts <= hi
