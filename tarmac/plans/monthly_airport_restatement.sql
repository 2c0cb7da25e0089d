-- Flights, cancellations and delays per flight month and origin airport; repeated rows count once.
WITH once AS (SELECT DISTINCT * FROM flights),
dated AS (
  SELECT *, try_cast(lpad(CAST("YEAR" AS VARCHAR), 4, '0') || '-' || CAST("MONTH" AS VARCHAR) || '-'
                     || CAST("DAY" AS VARCHAR) AS DATE) AS flight_date
  FROM once
)
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS flight_month, ORIGIN_AIRPORT, count(*) AS flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE DIVERTED = 1) AS diverted,
       count(*) FILTER (WHERE ARRIVAL_DELAY >= 15) AS delayed,
       avg(DEPARTURE_DELAY) AS avg_delay, max(LOADED_AT) AS last_loaded
FROM dated
WHERE flight_date IS NOT NULL
GROUP BY ALL
