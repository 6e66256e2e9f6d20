-- Each final order's restaurant looked up in the restaurant dimension.
WITH orders AS (
    SELECT _id AS order_key, restaurant.id AS restaurant_key
    FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts) AS rn
          FROM order_docs WHERE final_status IN ('CLOSED', 'CANCELLED')) WHERE rn = 1
), restaurants AS (
    SELECT _id AS restaurant_id, name AS restaurant_name
    FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts) AS rn
          FROM restaurant_docs WHERE name IS NOT NULL) WHERE rn = 1
)
SELECT o.order_key, o.restaurant_key, r.restaurant_id IS NOT NULL AS found, r.restaurant_name
FROM orders o LEFT JOIN restaurants r ON r.restaurant_id = o.restaurant_key
