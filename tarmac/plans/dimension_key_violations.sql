-- Codes of the airline and airport lists that are NULL or listed more than once.
SELECT 'airlines' AS list_name, IATA_CODE AS code, count(*) AS rows
FROM airlines GROUP BY IATA_CODE HAVING IATA_CODE IS NULL OR count(*) > 1
UNION ALL
SELECT 'airports' AS list_name, IATA_CODE AS code, count(*) AS rows
FROM airports GROUP BY IATA_CODE HAVING IATA_CODE IS NULL OR count(*) > 1
