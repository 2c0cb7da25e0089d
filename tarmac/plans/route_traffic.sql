-- Flight count and mean air time per ordered origin and destination pair.
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT,
       count(ORIGIN_AIRPORT) AS tail_count, avg(AIR_TIME) AS avg_air_time
FROM flights
GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT
