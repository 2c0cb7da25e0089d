-- The run of 2022-03-01: the headings of the article whose id is that date's ISO weekday.
SELECT c.ds, CAST(isodow(c.ds) AS INTEGER) AS day_of_week, a.heading
FROM (SELECT DATE '2022-03-01' AS ds) c
LEFT JOIN (SELECT DISTINCT id, heading FROM articles WHERE id BETWEEN 1 AND 6) a
  ON a.id = isodow(c.ds)
WHERE isodow(c.ds) <> 7
