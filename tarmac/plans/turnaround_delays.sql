-- Per airport, how often an aircraft that arrives 15 or more minutes late also leaves 15 or more
-- minutes late on its next flight of the same day.
WITH flown AS (
  SELECT DISTINCT *, upper(trim(TAIL_NUMBER)) AS aircraft
  FROM flights
  WHERE DEPARTURE_DELAY IS NOT NULL AND SCHEDULED_DEPARTURE IS NOT NULL AND trim(TAIL_NUMBER) <> ''
), turns AS (
  SELECT DESTINATION_AIRPORT AS airport, ARRIVAL_DELAY AS arrival,
         lead(ORIGIN_AIRPORT) OVER in_order AS next_origin,
         lead(DEPARTURE_DELAY) OVER in_order AS departure
  FROM flown
  WINDOW in_order AS (
    PARTITION BY YEAR, MONTH, DAY, aircraft
    ORDER BY SCHEDULED_DEPARTURE NULLS FIRST, ORIGIN_AIRPORT NULLS FIRST,
             DESTINATION_AIRPORT NULLS FIRST, DEPARTURE_DELAY NULLS FIRST, ARRIVAL_DELAY NULLS FIRST)
)
SELECT airport, count(*) AS turnarounds,
       count(*) FILTER (WHERE arrival >= 15) AS late_arrivals,
       count(*) FILTER (WHERE arrival >= 15 AND departure >= 15) AS late_both,
       avg(departure - arrival) AS avg_change
FROM turns
WHERE airport = next_origin AND arrival IS NOT NULL
GROUP BY airport
