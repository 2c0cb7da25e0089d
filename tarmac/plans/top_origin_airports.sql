-- The ten origin airports with the most flight rows, ties by code.
SELECT ORIGIN_AIRPORT, count(*) AS count
FROM flights
WHERE ORIGIN_AIRPORT IS NOT NULL
GROUP BY ORIGIN_AIRPORT
ORDER BY count DESC, ORIGIN_AIRPORT
LIMIT 10
