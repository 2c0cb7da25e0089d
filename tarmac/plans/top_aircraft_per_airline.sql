-- For each airline code, its ten most-flown tail numbers ranked 1..10.
WITH counts AS (
  SELECT AIRLINE, TAIL_NUMBER, count(*) AS count
  FROM flights
  WHERE AIRLINE IS NOT NULL AND TAIL_NUMBER IS NOT NULL
  GROUP BY AIRLINE, TAIL_NUMBER
), ranked AS (
  SELECT AIRLINE, CAST(row_number() OVER (PARTITION BY AIRLINE ORDER BY count DESC, TAIL_NUMBER) AS INTEGER) AS rank,
         TAIL_NUMBER, count
  FROM counts
)
SELECT AIRLINE, rank, TAIL_NUMBER, count FROM ranked WHERE rank <= 10
