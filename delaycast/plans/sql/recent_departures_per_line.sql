-- Each distinct line with the other departures that left its origin in the two hours before its schedule.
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
numbered AS (SELECT *, row_number() OVER () AS id, dep_seconds + 60 * dep_delay AS left_at FROM timed)
SELECT any_value(a.src_file), any_value(a.src_line), any_value(a.Origin), any_value(a.dep_seconds),
  CASE WHEN any_value(a.Origin) IS NOT NULL AND any_value(a.dep_seconds) IS NOT NULL THEN count(b.id) END AS recent_departures,
  avg(b.dep_delay) AS recent_dep_delay
FROM numbered a LEFT JOIN numbered b
  ON a.Origin = b.Origin AND a.id <> b.id AND b.left_at >= a.dep_seconds - 7200 AND b.left_at < a.dep_seconds
GROUP BY a.id
