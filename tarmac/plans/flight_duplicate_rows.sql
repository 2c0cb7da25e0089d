-- Distinct flight rows delivered at least twice, with their number of copies.
SELECT *, count(*) AS copies FROM flights GROUP BY ALL HAVING count(*) >= 2
