-- One row per distinct flight row.
SELECT DISTINCT * FROM flights
