-- First version of every order document.
SELECT _id AS order_key, final_status AS first_status, update_ts AS first_update_ts
FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts) AS rn FROM order_docs) WHERE rn = 1
