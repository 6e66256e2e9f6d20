-- User versions merged last-write-wins; the id is the rank of each key's first version.
WITH firsts AS (
    SELECT _id, min(update_ts) AS first_ts FROM user_docs GROUP BY _id
), ids AS (
    SELECT _id, CAST(row_number() OVER (ORDER BY first_ts, _id) AS BIGINT) AS id FROM firsts
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM user_docs)
    WHERE rn = 1
)
SELECT ids.id, latest._id, latest.name, latest.login, latest.update_ts FROM latest JOIN ids USING (_id)
