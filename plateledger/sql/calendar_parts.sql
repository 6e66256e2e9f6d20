-- Calendar parts of every distinct order time.
SELECT DISTINCT date AS ts, CAST(year(date) AS SMALLINT) AS year, CAST(month(date) AS SMALLINT) AS month,
       CAST(day(date) AS SMALLINT) AS day, CAST(date AS DATE) AS date, strftime(date, '%H:%M:%S') AS time
FROM order_docs WHERE date IS NOT NULL
