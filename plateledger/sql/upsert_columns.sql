-- Couriers merged by fetch: name and last_seen from the latest fetch, first_seen from the earliest.
WITH docs AS (
    SELECT fetched_at, doc, json_extract_string(doc, '$._id') AS courier_id,
           CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name
    FROM courier_api
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$._id') = 'VARCHAR'
), per_fetch AS (
    SELECT *, row_number() OVER (PARTITION BY courier_id, fetched_at ORDER BY doc DESC) AS rn FROM docs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY fetched_at DESC) AS latest,
           min(fetched_at) OVER (PARTITION BY courier_id) AS first_seen
    FROM per_fetch WHERE rn = 1
)
SELECT courier_id, name, first_seen, fetched_at AS last_seen FROM ranked WHERE latest = 1
