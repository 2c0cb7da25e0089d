-- The delivered flight rows under the declared columns, unchanged.
SELECT * FROM flights
