-- Flight codes, per role, that match no airline or airport, with their flight rows.
SELECT 'airline' AS role, AIRLINE AS code, count(*) AS flights
FROM flights f WHERE NOT EXISTS (SELECT 1 FROM airlines a WHERE a.IATA_CODE = f.AIRLINE)
GROUP BY AIRLINE
UNION ALL
SELECT 'origin' AS role, ORIGIN_AIRPORT AS code, count(*) AS flights
FROM flights f WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = f.ORIGIN_AIRPORT)
GROUP BY ORIGIN_AIRPORT
UNION ALL
SELECT 'destination' AS role, DESTINATION_AIRPORT AS code, count(*) AS flights
FROM flights f WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = f.DESTINATION_AIRPORT)
GROUP BY DESTINATION_AIRPORT
