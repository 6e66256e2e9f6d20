-- Pairs of dishes that share orders of a restaurant, with their lift.
WITH first_final AS (
    SELECT _id, restaurant.id AS restaurant_key, order_items
    FROM order_docs WHERE final_status IN ('CLOSED', 'CANCELLED')
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts) = 1
), dishes AS (
    SELECT DISTINCT _id, restaurant_key, item.id AS product
    FROM (SELECT _id, restaurant_key, unnest(order_items) AS item FROM first_final)
    WHERE restaurant_key IS NOT NULL AND item.id IS NOT NULL
), singles AS (
    SELECT restaurant_key, product, count(*) AS n FROM dishes GROUP BY ALL
), totals AS (
    SELECT restaurant_key, count(DISTINCT _id) AS n FROM dishes GROUP BY ALL
), pairs AS (
    SELECT a.restaurant_key, a.product AS product_a, b.product AS product_b, count(*) AS orders_together
    FROM dishes a JOIN dishes b ON a._id = b._id AND a.product < b.product GROUP BY ALL
)
SELECT p.restaurant_key, product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together * t.n AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs p JOIN totals t USING (restaurant_key)
JOIN singles a ON a.restaurant_key = p.restaurant_key AND a.product = product_a
JOIN singles b ON b.restaurant_key = p.restaurant_key AND b.product = product_b
