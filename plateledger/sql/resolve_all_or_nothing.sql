-- Per readable bonus transaction: its lines, lines with an unknown product, and whether it is complete.
WITH events AS (
    SELECT id AS event_id, event_value AS v FROM bonus_outbox
    WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
      AND json_type(event_value, '$.product_payments') = 'ARRAY'
), known AS (
    SELECT DISTINCT item._id AS product_id FROM (SELECT unnest(menu) AS item FROM restaurant_docs)
    WHERE item._id IS NOT NULL
), lines AS (
    SELECT event_id,
           CASE WHEN json_type(v, '$.product_payments[' || (i - 1) || '].product_id') = 'VARCHAR'
                THEN json_extract_string(v, '$.product_payments[' || (i - 1) || '].product_id') END AS product_id
    FROM events, range(1, CAST(json_array_length(v, '$.product_payments') AS BIGINT) + 1) AS t(i)
), per_event AS (
    SELECT e.event_id, CAST(json_array_length(e.v, '$.product_payments') AS INTEGER) AS lines,
           CAST(count(l.event_id) FILTER (WHERE l.product_id IS NULL OR l.product_id NOT IN
                (SELECT product_id FROM known)) AS INTEGER) AS unknown_lines
    FROM events e LEFT JOIN lines l ON l.event_id = e.event_id
    GROUP BY e.event_id, e.v
)
SELECT event_id, lines, unknown_lines, lines > 0 AND unknown_lines = 0 AS complete FROM per_event
