-- Flights in the air, counted minute by minute: the mean and the peak of each day.
WITH flown AS (
  SELECT DISTINCT *, try_cast(lpad(CAST("YEAR" AS VARCHAR), 4, '0') || '-' || CAST("MONTH" AS VARCHAR)
                              || '-' || CAST("DAY" AS VARCHAR) AS DATE) AS flight_date
  FROM flights
), timed AS (
  SELECT date_diff('day', DATE '1970-01-01', flight_date) * 1440 + SCHEDULED_DEPARTURE // 100 * 60
         + SCHEDULED_DEPARTURE % 100 + DEPARTURE_DELAY + TAXI_OUT AS take_off, AIR_TIME
  FROM flown
  WHERE flight_date IS NOT NULL AND AIR_TIME IS NOT NULL AND SCHEDULED_DEPARTURE IS NOT NULL
    AND DEPARTURE_DELAY IS NOT NULL AND TAXI_OUT IS NOT NULL
), minutes AS (
  SELECT unnest(range(take_off, take_off + CAST(ceil(AIR_TIME) AS BIGINT))) AS clock FROM timed
), counted AS (
  SELECT CAST(floor(clock / 1440) AS BIGINT) AS day, clock, count(*) AS n FROM minutes GROUP BY clock
)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, sum(n) / 1440 AS avg_in_air,
       max(n) AS peak_in_air, CAST(arg_max(clock, n * 1440 - (clock - day * 1440)) - day * 1440 AS INTEGER) AS peak_minute
FROM counted
GROUP BY day
