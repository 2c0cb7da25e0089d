-- Departures per flight date and origin, split into rows delivered before and at or after
-- UTC midnight of flight date + 3 days; rows without a valid date are ignored.
WITH rows AS (
  SELECT try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d')::DATE AS flight_date,
         ORIGIN_AIRPORT, LOADED_AT
  FROM flights
)
SELECT flight_date, ORIGIN_AIRPORT,
       count(*) FILTER (WHERE LOADED_AT < timezone('UTC', (flight_date + 3)::TIMESTAMP)) AS flights,
       count(*) FILTER (WHERE LOADED_AT >= timezone('UTC', (flight_date + 3)::TIMESTAMP)) AS late_rows
FROM rows
WHERE flight_date IS NOT NULL
GROUP BY flight_date, ORIGIN_AIRPORT
