-- Order dimension: first final write per order, resolved in (update_ts, _id) order up to the
-- first order whose user or restaurant is missing.
WITH final_orders AS (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts) AS rn
    FROM order_docs WHERE final_status IN ('CLOSED', 'CANCELLED')
), candidates AS (
    SELECT _id AS order_key, update_ts, date AS order_ts, "user".id AS user_key, restaurant.id AS restaurant_key
    FROM final_orders WHERE rn = 1
), users AS (
    SELECT DISTINCT _id FROM user_docs WHERE name IS NOT NULL AND login IS NOT NULL
), restaurants AS (
    SELECT DISTINCT _id FROM restaurant_docs WHERE name IS NOT NULL
), marked AS (
    SELECT c.*, (u._id IS NOT NULL AND r._id IS NOT NULL) AS ok
    FROM candidates c LEFT JOIN users u ON u._id = c.user_key LEFT JOIN restaurants r ON r._id = c.restaurant_key
), stop AS (
    SELECT min(update_ts) AS ts FROM marked WHERE NOT ok
), stop_key AS (
    SELECT min(order_key) AS k FROM marked, stop WHERE NOT ok AND update_ts = stop.ts
), dm_orders AS (
    SELECT m.* FROM marked m, stop, stop_key
    WHERE stop.ts IS NULL OR m.update_ts < stop.ts OR (m.update_ts = stop.ts AND m.order_key < stop_key.k)
)
SELECT order_key, order_status, user_key, restaurant_key, order_ts
FROM dm_orders JOIN (SELECT _id, final_status AS order_status, update_ts FROM final_orders WHERE rn = 1) f
  ON f._id = dm_orders.order_key
