-- Menu items absent from every restaurant's first version, with where and when they first appear.
WITH firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts) AS rn FROM restaurant_docs)
    WHERE rn = 1
), loaded AS (
    SELECT DISTINCT item._id AS product_id FROM (SELECT unnest(menu) AS item FROM firsts)
), items AS (
    SELECT item._id AS product_id, _id AS restaurant_id, update_ts
    FROM (SELECT _id, update_ts, unnest(menu) AS item FROM restaurant_docs)
    WHERE item._id IS NOT NULL AND item._id NOT IN (SELECT product_id FROM loaded WHERE product_id IS NOT NULL)
)
SELECT product_id, restaurant_id, update_ts AS first_seen
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY update_ts, restaurant_id) AS rn FROM items)
WHERE rn = 1
