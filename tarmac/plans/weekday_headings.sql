-- Monday-Saturday dates from 2022-03-01 to 2022-03-14 with the heading of article id = ISO weekday.
SELECT c.ds, CAST(isodow(c.ds) AS INTEGER) AS day_of_week, a.heading
FROM (SELECT CAST(DATE '2022-03-01' + CAST(i AS INTEGER) AS DATE) AS ds FROM range(14) t(i)) c
LEFT JOIN (SELECT DISTINCT id, heading FROM articles WHERE id BETWEEN 1 AND 6) a
  ON a.id = isodow(c.ds)
WHERE isodow(c.ds) <> 7
