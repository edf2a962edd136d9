-- Per day and pair of airports the connection with one stop of fewest minutes, over all pairs of lines.
WITH parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(Year), '[+-]?[0-9]+') THEN TRY_CAST(trim(Year) AS INTEGER) END AS y, CASE WHEN regexp_full_match(trim(Month), '[+-]?[0-9]+') THEN TRY_CAST(trim(Month) AS INTEGER) END AS m, CASE WHEN regexp_full_match(trim(DayofMonth), '[+-]?[0-9]+') THEN TRY_CAST(trim(DayofMonth) AS INTEGER) END AS d,
    CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN CAST(CRSDepTime AS INTEGER) END AS dep_clock,
    CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN CAST(CRSArrTime AS INTEGER) END AS arr_clock
  FROM flight_records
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
usable AS (
  SELECT *, CASE WHEN regexp_full_match(trim(CRSElapsedTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(CRSElapsedTime) AS DOUBLE) END AS elapsed FROM timed
  WHERE dep_seconds IS NOT NULL AND arr_seconds IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND regexp_full_match(trim(CRSElapsedTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
pairs AS (
  SELECT a.flight_date, a.Origin, b.Dest, a.elapsed + b.elapsed + (b.dep_seconds - a.arr_seconds) / 60 AS minutes, a.Dest AS via, a.dep_seconds,
    a.UniqueCarrier AS first_carrier, a.FlightNum AS first_flight, b.UniqueCarrier AS second_carrier, b.FlightNum AS second_flight,
    (b.dep_seconds - a.arr_seconds) / 60 - a.arr_delay + b.dep_delay AS change_minutes
  FROM usable a JOIN usable b ON a.flight_date = b.flight_date AND a.Dest = b.Origin AND b.Dest <> a.Origin
    AND a.arr_seconds >= a.dep_seconds AND b.dep_seconds - a.arr_seconds BETWEEN 2700 AND 14400
)
SELECT * FROM pairs
QUALIFY row_number() OVER (
  PARTITION BY flight_date, Origin, Dest
  ORDER BY minutes, via, dep_seconds, first_carrier NULLS LAST, first_flight NULLS LAST, second_carrier NULLS LAST, second_flight NULLS LAST, change_minutes NULLS LAST
) = 1
