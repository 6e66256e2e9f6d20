-- Deliveries of the seven days before the latest fetch, timed by their first parseable document.
WITH docs AS (
    SELECT fetched_at, doc, json_extract_string(doc, '$.delivery_id') AS delivery_id,
           json_extract_string(doc, '$.delivery_ts') AS ts_text
    FROM delivery_api
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.delivery_id') = 'VARCHAR'
      AND json_type(doc, '$.delivery_ts') = 'VARCHAR'
), timed AS (
    SELECT *, try_strptime(ts_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS delivery_ts FROM docs
    WHERE regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
), firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at, doc) AS rn
                   FROM timed WHERE delivery_ts IS NOT NULL) WHERE rn = 1
), bound AS (SELECT max(fetched_at) AS as_of FROM delivery_api)
SELECT delivery_id, delivery_ts FROM firsts, bound
WHERE delivery_ts >= as_of - INTERVAL 7 DAYS AND delivery_ts < as_of
