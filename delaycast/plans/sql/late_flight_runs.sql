-- Runs of late flights of one aircraft, each flight within a day of the one before.
WITH parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(Year), '[+-]?[0-9]+') THEN TRY_CAST(trim(Year) AS INTEGER) END AS y, CASE WHEN regexp_full_match(trim(Month), '[+-]?[0-9]+') THEN TRY_CAST(trim(Month) AS INTEGER) END AS m, CASE WHEN regexp_full_match(trim(DayofMonth), '[+-]?[0-9]+') THEN TRY_CAST(trim(DayofMonth) AS INTEGER) END AS d,
    CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN CAST(CRSDepTime AS INTEGER) END AS dep_clock,
    CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN CAST(CRSArrTime AS INTEGER) END AS arr_clock
  FROM (SELECT DISTINCT * FROM flight_records)
),
dated AS (
  SELECT *, CASE WHEN y BETWEEN 1 AND 9999 AND m IS NOT NULL AND d IS NOT NULL THEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS flight_date
  FROM parts
),
timed AS (
  SELECT *,
    CAST((flight_date - DATE '1970-01-01') * 86400 + (CASE WHEN dep_clock = 2400 THEN 1440 WHEN dep_clock // 100 <= 23 AND dep_clock % 100 <= 59 THEN (dep_clock // 100) * 60 + dep_clock % 100 END) * 60 AS BIGINT) AS dep_seconds,
    CAST((flight_date - DATE '1970-01-01') * 86400 + (CASE WHEN arr_clock = 2400 THEN 1440 WHEN arr_clock // 100 <= 23 AND arr_clock % 100 <= 59 THEN (arr_clock // 100) * 60 + arr_clock % 100 END) * 60 AS BIGINT) AS arr_seconds,
    CASE WHEN regexp_full_match(trim(ArrDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ArrDelay) AS DOUBLE) END AS arr_delay,
    CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DepDelay) AS DOUBLE) END AS dep_delay
  FROM dated
),
flights AS (
  SELECT TailNum, dep_seconds, max(arr_delay) AS delay FROM timed
  WHERE TailNum <> 'NA' AND dep_seconds IS NOT NULL AND arr_delay IS NOT NULL GROUP BY ALL
),
marked AS (
  SELECT *, delay >= 15 AS late,
    coalesce(lag(delay) OVER w >= 15 AND dep_seconds - lag(dep_seconds) OVER w <= 86400, FALSE) AS goes_on
  FROM flights WINDOW w AS (PARTITION BY TailNum ORDER BY dep_seconds)
),
chained AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY TailNum ORDER BY dep_seconds) AS chain FROM marked WHERE late
)
SELECT TailNum, min(dep_seconds), max(dep_seconds), count(*), min_by(delay, dep_seconds), min(delay), sum(delay)
FROM chained GROUP BY TailNum, chain
