-- Exact total, bonus, fee and reward per bonus transaction whose lines all carry numeric amounts.
WITH events AS (
    SELECT id AS event_id, event_value AS v FROM bonus_outbox
    WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
      AND json_type(event_value, '$.product_payments') = 'ARRAY'
), lines AS (
    SELECT event_id,
           json_type(v, '$.product_payments[' || (i - 1) || '].product_cost') AS ct,
           json_extract(v, '$.product_payments[' || (i - 1) || '].product_cost')::VARCHAR AS c,
           json_type(v, '$.product_payments[' || (i - 1) || '].bonus_payment') AS bt,
           json_extract(v, '$.product_payments[' || (i - 1) || '].bonus_payment')::VARCHAR AS b
    FROM events, range(1, CAST(json_array_length(v, '$.product_payments') AS BIGINT) + 1) AS t(i)
), typed AS (
    SELECT event_id,
           CASE WHEN ct IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(c AS DECIMAL(38, 18))
                     = round(TRY_CAST(c AS DECIMAL(38, 18)), 2) THEN TRY_CAST(c AS DECIMAL(14, 2)) END AS cost,
           CASE WHEN bt IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(b AS DECIMAL(38, 18))
                     = round(TRY_CAST(b AS DECIMAL(38, 18)), 2) THEN TRY_CAST(b AS DECIMAL(14, 2)) END AS bonus
    FROM lines
), per_event AS (
    SELECT e.event_id, coalesce(sum(t.cost), 0) AS total, coalesce(sum(t.bonus), 0) AS bonus,
           bool_and(t.event_id IS NULL OR (t.cost IS NOT NULL AND t.bonus IS NOT NULL)) AS ok
    FROM events e LEFT JOIN typed t ON t.event_id = e.event_id GROUP BY e.event_id
)
SELECT event_id, CAST(total AS DECIMAL(19, 5)) AS total, CAST(bonus AS DECIMAL(19, 5)) AS bonus,
       CAST(total * 0.25 AS DECIMAL(19, 5)) AS fee, CAST(total - bonus - total * 0.25 AS DECIMAL(19, 5)) AS reward
FROM per_event WHERE ok
