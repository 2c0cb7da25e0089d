-- Flight count and mean air time per airline code.
SELECT AIRLINE, count(AIRLINE) AS tail_count, avg(AIR_TIME) AS avg_air_time
FROM flights
GROUP BY AIRLINE
