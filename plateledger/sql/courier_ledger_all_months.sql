-- Courier ledger for every month: first valid delivery document per delivery,
-- resolved against loaded orders and couriers, grouped by the order's month.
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
), couriers AS (
    SELECT json_extract_string(doc, '$._id') AS courier_id, json_extract_string(doc, '$.name') AS courier_name,
           row_number() OVER (PARTITION BY json_extract_string(doc, '$._id') ORDER BY fetched_at, doc) AS rn
    FROM courier_api
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
      AND json_type(doc, '$._id') = 'VARCHAR' AND json_type(doc, '$.name') = 'VARCHAR'
), docs AS (
    SELECT fetched_at, doc,
           json_extract_string(doc, '$.order_id') AS order_id,
           json_extract_string(doc, '$.delivery_id') AS delivery_id,
           json_extract_string(doc, '$.courier_id') AS courier_id,
           json_extract_string(doc, '$.delivery_ts') AS ts_text,
           json_type(doc, '$.rate') AS rate_type, json_extract(doc, '$.rate')::VARCHAR AS rate_raw,
           json_extract_string(doc, '$.rate') AS rate_str,
           json_type(doc, '$.tip_sum') AS tip_type, json_extract(doc, '$.tip_sum')::VARCHAR AS tip_raw,
           json_type(doc, '$.sum') AS sum_type, json_extract(doc, '$.sum')::VARCHAR AS sum_raw
    FROM delivery_api
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
      AND json_type(doc, '$.order_id') = 'VARCHAR' AND json_type(doc, '$.delivery_id') = 'VARCHAR'
      AND json_type(doc, '$.courier_id') = 'VARCHAR' AND json_type(doc, '$.address') = 'VARCHAR'
      AND json_type(doc, '$.delivery_ts') = 'VARCHAR'
), typed AS (
    SELECT *,
           CASE WHEN rate_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND TRY_CAST(rate_raw AS DECIMAL(38, 18)) = floor(TRY_CAST(rate_raw AS DECIMAL(38, 18)))
                THEN TRY_CAST(TRY_CAST(rate_raw AS DECIMAL(38, 18)) AS INTEGER)
                WHEN rate_type = 'VARCHAR' AND regexp_full_match(rate_str, '-?[0-9]{1,9}')
                THEN TRY_CAST(rate_str AS INTEGER) END AS rate,
           CASE WHEN tip_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND TRY_CAST(tip_raw AS DECIMAL(38, 18)) = round(TRY_CAST(tip_raw AS DECIMAL(38, 18)), 2)
                THEN TRY_CAST(tip_raw AS DECIMAL(14, 2)) END AS tip_sum,
           CASE WHEN sum_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND TRY_CAST(sum_raw AS DECIMAL(38, 18)) = round(TRY_CAST(sum_raw AS DECIMAL(38, 18)), 2)
                THEN TRY_CAST(sum_raw AS DECIMAL(14, 2)) END AS total_sum
    FROM docs
    WHERE regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND try_strptime(ts_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) IS NOT NULL
), valid AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at, doc) AS rn
    FROM typed
    WHERE rate BETWEEN 0 AND 5 AND tip_sum >= 0 AND total_sum >= 0
), facts AS (
    SELECT v.courier_id, c.courier_name, year(o.order_ts) AS y, month(o.order_ts) AS m,
           v.rate, v.tip_sum, v.total_sum
    FROM valid v
    JOIN dm_orders o ON o.order_key = v.order_id
    JOIN couriers c ON c.courier_id = v.courier_id AND c.rn = 1
    WHERE v.rn = 1
), grouped AS (
    SELECT courier_id, courier_name, y, m, count(*) AS n, sum(rate) AS rating_sum,
           sum(total_sum) AS total, sum(tip_sum) AS tips,
           sum(greatest(0.05 * total_sum, 100)) AS pay0, sum(greatest(0.07 * total_sum, 150)) AS pay1,
           sum(greatest(0.08 * total_sum, 175)) AS pay2, sum(greatest(0.10 * total_sum, 200)) AS pay3
    FROM facts GROUP BY ALL
), tiered AS (
    SELECT *, CASE WHEN 10 * rating_sum < 40 * n THEN pay0 WHEN 10 * rating_sum < 45 * n THEN pay1
                   WHEN 10 * rating_sum < 49 * n THEN pay2 ELSE pay3 END AS order_sum
    FROM grouped
)
SELECT courier_id, courier_name, CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month,
       CAST(n AS INTEGER) AS orders_count,
       CAST(total AS DECIMAL(19, 5)) AS orders_total_sum,
       CAST(floor((200000 * rating_sum + n) / (2 * n)) / 100000 AS DECIMAL(19, 5)) AS rate_avg,
       CAST(total * 0.25 AS DECIMAL(19, 5)) AS order_processing_fee,
       CAST(order_sum AS DECIMAL(19, 5)) AS courier_order_sum,
       CAST(tips AS DECIMAL(19, 5)) AS courier_tips_sum,
       CAST(order_sum + tips * 0.95 AS DECIMAL(19, 5)) AS courier_reward_sum
FROM tiered
