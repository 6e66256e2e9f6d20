-- Distinct orders and lines per restaurant and order date over loaded sales facts.
WITH final_orders AS (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts) AS rn
    FROM order_docs WHERE final_status IN ('CLOSED', 'CANCELLED')
), candidates AS (
    SELECT _id AS order_key, update_ts, date AS order_ts, "user".id AS user_key, restaurant.id AS restaurant_key
    FROM final_orders WHERE rn = 1
), users AS (
    SELECT DISTINCT _id FROM user_docs WHERE name IS NOT NULL AND login IS NOT NULL
), restaurants AS (
    SELECT _id AS restaurant_id, name AS restaurant_name
    FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts) AS rn
          FROM restaurant_docs WHERE name IS NOT NULL) WHERE rn = 1
), marked AS (
    SELECT c.*, (u._id IS NOT NULL AND r.restaurant_id IS NOT NULL) AS ok
    FROM candidates c LEFT JOIN users u ON u._id = c.user_key
    LEFT JOIN restaurants r ON r.restaurant_id = c.restaurant_key
), stop AS (
    SELECT min(update_ts) AS ts FROM marked WHERE NOT ok
), stop_key AS (
    SELECT min(order_key) AS k FROM marked, stop WHERE NOT ok AND update_ts = stop.ts
), dm_orders AS (
    SELECT m.* FROM marked m, stop, stop_key
    WHERE stop.ts IS NULL OR m.update_ts < stop.ts OR (m.update_ts = stop.ts AND m.order_key < stop_key.k)
), products AS (
    SELECT DISTINCT item._id AS product_id
    FROM (SELECT unnest(menu) AS item FROM restaurant_docs)
    WHERE item._id IS NOT NULL AND item.name IS NOT NULL AND item.price IS NOT NULL AND item.price >= 0
), events AS (
    SELECT id AS event_id, event_value AS v FROM bonus_outbox
    WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
      AND json_type(event_value, '$.order_id') = 'VARCHAR' AND json_type(event_value, '$.product_payments') = 'ARRAY'
), lines AS (
    SELECT event_id, json_extract_string(v, '$.order_id') AS order_id, CAST(i - 1 AS INTEGER) AS position,
           json_extract(v, '$.product_payments[' || (i - 1) || ']') AS line
    FROM events, range(1, CAST(json_array_length(v, '$.product_payments') AS BIGINT) + 1) AS t(i)
), typed AS (
    SELECT event_id, order_id, position,
           json_type(line) = 'OBJECT' AND json_type(line, '$.product_id') = 'VARCHAR' AS shape_ok,
           json_extract_string(line, '$.product_id') AS product_id,
           CASE WHEN json_type(line, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND TRY_CAST(json_extract(line, '$.quantity')::VARCHAR AS DECIMAL(38, 18))
                         = floor(TRY_CAST(json_extract(line, '$.quantity')::VARCHAR AS DECIMAL(38, 18)))
                THEN TRY_CAST(TRY_CAST(json_extract(line, '$.quantity')::VARCHAR AS DECIMAL(38, 18)) AS INTEGER)
           END AS quantity,
           CASE WHEN json_type(line, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND TRY_CAST(json_extract(line, '$.price')::VARCHAR AS DECIMAL(38, 18))
                         = round(TRY_CAST(json_extract(line, '$.price')::VARCHAR AS DECIMAL(38, 18)), 2)
                THEN TRY_CAST(json_extract(line, '$.price')::VARCHAR AS DECIMAL(14, 2)) END AS price,
           CASE WHEN json_type(line, '$.product_cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND TRY_CAST(json_extract(line, '$.product_cost')::VARCHAR AS DECIMAL(38, 18))
                         = round(TRY_CAST(json_extract(line, '$.product_cost')::VARCHAR AS DECIMAL(38, 18)), 2)
                THEN TRY_CAST(json_extract(line, '$.product_cost')::VARCHAR AS DECIMAL(14, 2)) END AS total_sum,
           CASE WHEN json_type(line, '$.bonus_payment') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND TRY_CAST(json_extract(line, '$.bonus_payment')::VARCHAR AS DECIMAL(38, 18))
                         = round(TRY_CAST(json_extract(line, '$.bonus_payment')::VARCHAR AS DECIMAL(38, 18)), 2)
                THEN TRY_CAST(json_extract(line, '$.bonus_payment')::VARCHAR AS DECIMAL(14, 2)) END AS bonus_payment,
           CASE WHEN json_type(line, '$.bonus_grant') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND TRY_CAST(json_extract(line, '$.bonus_grant')::VARCHAR AS DECIMAL(38, 18))
                         = round(TRY_CAST(json_extract(line, '$.bonus_grant')::VARCHAR AS DECIMAL(38, 18)), 2)
                THEN TRY_CAST(json_extract(line, '$.bonus_grant')::VARCHAR AS DECIMAL(14, 2)) END AS bonus_grant
    FROM lines
), checked_lines AS (
    SELECT t.*, p.product_id IS NOT NULL AS known,
           coalesce(shape_ok, false) AND quantity IS NOT NULL AND price >= 0 AND total_sum >= 0
               AND bonus_payment >= 0 AND bonus_grant >= 0 AS line_ok
    FROM typed t LEFT JOIN products p ON p.product_id = t.product_id
), loaded_events AS (
    SELECT event_id FROM checked_lines GROUP BY event_id HAVING bool_and(coalesce(line_ok, false)) AND bool_and(known)
), facts AS (
    SELECT j.*, o.restaurant_key, CAST(o.order_ts AS DATE) AS order_date
    FROM checked_lines j JOIN loaded_events USING (event_id) JOIN dm_orders o ON o.order_key = j.order_id
)
SELECT restaurant_key, order_date, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM facts GROUP BY ALL
