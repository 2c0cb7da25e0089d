-- Per airline code and flight month: flights arriving 15 or more minutes late and the minutes
-- attributed to each delay cause; rows without a valid flight date are ignored.
WITH rows AS (
  SELECT date_trunc('month', try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d'))::DATE AS month,
         *
  FROM flights
)
SELECT AIRLINE, month,
       count(*) FILTER (WHERE ARRIVAL_DELAY >= 15) AS delayed_flights,
       sum(AIR_SYSTEM_DELAY)::BIGINT AS air_system_minutes,
       sum(SECURITY_DELAY)::BIGINT AS security_minutes,
       sum(AIRLINE_DELAY)::BIGINT AS airline_minutes,
       sum(LATE_AIRCRAFT_DELAY)::BIGINT AS late_aircraft_minutes,
       sum(WEATHER_DELAY)::BIGINT AS weather_minutes
FROM rows
WHERE month IS NOT NULL
GROUP BY AIRLINE, month
