-- The ten tail numbers with the most flight rows, ties by tail number.
SELECT TAIL_NUMBER, count(*) AS count
FROM flights
WHERE TAIL_NUMBER IS NOT NULL
GROUP BY TAIL_NUMBER
ORDER BY count DESC, TAIL_NUMBER
LIMIT 10
