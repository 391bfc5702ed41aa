-- Each distinct value of each hourly category column numbered 0..n-1 in ascending value order.
WITH cells AS (
  SELECT 'season' AS "column", season AS value FROM bike_hours
  UNION ALL SELECT 'yr', yr FROM bike_hours
  UNION ALL SELECT 'mnth', mnth FROM bike_hours
  UNION ALL SELECT 'hr', hr FROM bike_hours
  UNION ALL SELECT 'holiday', holiday FROM bike_hours
  UNION ALL SELECT 'weekday', weekday FROM bike_hours
  UNION ALL SELECT 'workingday', workingday FROM bike_hours
  UNION ALL SELECT 'weathersit', weathersit FROM bike_hours
)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT "column", value FROM cells)
