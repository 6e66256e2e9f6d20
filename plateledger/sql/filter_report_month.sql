-- First final write of each order whose order time falls in June 2024.
SELECT _id AS order_key, final_status AS order_status, date AS order_ts
FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts) AS rn
      FROM order_docs WHERE final_status IN ('CLOSED', 'CANCELLED'))
WHERE rn = 1 AND year(date) = 2024 AND month(date) = 6
