-- The articles table, copied unchanged.
SELECT id, heading FROM articles
