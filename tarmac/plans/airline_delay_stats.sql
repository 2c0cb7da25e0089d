-- Departure delay statistics per airline code whose worst delay reaches 1000.
SELECT AIRLINE,
       avg(DEPARTURE_DELAY) AS avg_delay,
       min(DEPARTURE_DELAY) AS min_delay,
       max(DEPARTURE_DELAY) AS max_delay,
       round(nullif(corr(DEPARTURE_DELAY, DAY_OF_WEEK), 'NaN'), 6) AS corr_delay2day_of_week
FROM flights
GROUP BY AIRLINE
HAVING max(DEPARTURE_DELAY) >= 1000
