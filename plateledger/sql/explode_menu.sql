-- Each restaurant's latest menu, one row per item.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
                   FROM restaurant_docs) WHERE rn = 1
)
SELECT _id AS restaurant_id, CAST(pos - 1 AS INTEGER) AS position, menu[pos]._id AS product_id,
       menu[pos].name AS product_name, menu[pos].price AS price, menu[pos].category AS category, update_ts
FROM latest, range(1, len(menu) + 1) AS t(pos)
