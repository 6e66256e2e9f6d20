-- Consecutive ids for restaurants in order of their first version.
SELECT _id AS restaurant_id, CAST(row_number() OVER (ORDER BY min(update_ts), _id) AS BIGINT) AS id
FROM restaurant_docs GROUP BY _id
