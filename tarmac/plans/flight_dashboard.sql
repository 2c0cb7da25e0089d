-- Each flight with its airline name and both airports' country, name and coordinates.
SELECT a.AIRLINE AS AIRLINE_NAME, f.TAIL_NUMBER,
       o.COUNTRY AS ORIGIN_COUNTRY, o.AIRPORT AS ORIGIN_AIRPORT_NAME,
       o.LATITUDE AS ORIGIN_LATITUDE, o.LONGITUDE AS ORIGIN_LONGITUDE,
       d.COUNTRY AS DESTINATION_COUNTRY, d.AIRPORT AS DESTINATION_AIRPORT_NAME,
       d.LATITUDE AS DESTINATION_LATITUDE, d.LONGITUDE AS DESTINATION_LONGITUDE
FROM flights f
JOIN airlines a ON f.AIRLINE = a.IATA_CODE
JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
JOIN airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
