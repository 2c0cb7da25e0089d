-- Per origin and flight month: rows, rows delivered at or after UTC midnight of flight date + 3
-- days, and their share; rows without a valid date are ignored.
WITH rows AS (
  SELECT try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d')::DATE AS flight_date,
         ORIGIN_AIRPORT, LOADED_AT
  FROM flights
)
SELECT ORIGIN_AIRPORT, date_trunc('month', flight_date)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE LOADED_AT >= timezone('UTC', (flight_date + 3)::TIMESTAMP)) AS late_rows,
       count(*) FILTER (WHERE LOADED_AT >= timezone('UTC', (flight_date + 3)::TIMESTAMP)) / count(*) AS late_share
FROM rows
WHERE flight_date IS NOT NULL
GROUP BY ORIGIN_AIRPORT, date_trunc('month', flight_date)
