-- Lines that give no row of the clean table, with the values each lacks.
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
located AS (SELECT DISTINCT iata FROM airports WHERE (CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(lat) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(long), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(long) AS DOUBLE) END) IS NOT NULL),
lacking AS (
  SELECT src_file, src_line, list_filter([
    CASE WHEN (CASE WHEN regexp_full_match(trim(Month), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Month) AS DOUBLE) END) IS NULL THEN 'Month' END,
    CASE WHEN (CASE WHEN regexp_full_match(trim(DayOfWeek), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DayOfWeek) AS DOUBLE) END) IS NULL THEN 'DayOfWeek' END,
    CASE WHEN (dep_seconds) IS NULL THEN 'CRSDepTime' END,
    CASE WHEN (arr_seconds) IS NULL THEN 'CRSArrTime' END,
    CASE WHEN (CASE WHEN regexp_full_match(trim(CRSElapsedTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(CRSElapsedTime) AS DOUBLE) END) IS NULL THEN 'CRSElapsedTime' END,
    CASE WHEN (arr_delay) IS NULL THEN 'ArrDelay' END,
    CASE WHEN (dep_delay) IS NULL THEN 'DepDelay' END,
    CASE WHEN (CASE WHEN regexp_full_match(trim(Distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Distance) AS DOUBLE) END) IS NULL THEN 'Distance' END,
    CASE WHEN (CASE WHEN regexp_full_match(trim(TaxiOut), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TaxiOut) AS DOUBLE) END) IS NULL THEN 'TaxiOut' END,
    CASE WHEN (UniqueCarrier) IS NULL THEN 'UniqueCarrier' END,
    CASE WHEN o.iata IS NULL THEN 'Origin' END,
    CASE WHEN d.iata IS NULL THEN 'Dest' END
  ], lambda x: x IS NOT NULL) AS missing
  FROM timed LEFT JOIN located o ON Origin = o.iata LEFT JOIN located d ON Dest = d.iata
)
SELECT * FROM lacking WHERE len(missing) > 0
