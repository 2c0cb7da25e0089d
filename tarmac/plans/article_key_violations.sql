-- Article ids that are NULL or occur in more than one row.
SELECT id, count(*) AS n FROM articles GROUP BY id HAVING id IS NULL OR count(*) > 1
