-- Sample standard deviation of arrival delay over the clean table.
WITH typed AS (
  SELECT
    Year,
    Month,
    DayofMonth AS DayOfMonth,
    CASE WHEN regexp_full_match(trim(DayOfWeek), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DayOfWeek) AS DOUBLE) END AS DayOfWeek,
    CASE WHEN regexp_full_match(trim(DepTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DepTime) AS DOUBLE) END AS DepTime,
    CRSDepTime,
    CRSArrTime,
    UniqueCarrier,
    FlightNum,
    TailNum,
    CASE WHEN regexp_full_match(trim(CRSElapsedTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(CRSElapsedTime) AS DOUBLE) END AS CRSElapsedTime,
    CASE WHEN regexp_full_match(trim(ArrDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ArrDelay) AS DOUBLE) END AS ArrDelay,
    CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DepDelay) AS DOUBLE) END AS DepDelay,
    Origin,
    Dest,
    CASE WHEN regexp_full_match(trim(Distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Distance) AS DOUBLE) END AS Distance,
    CASE WHEN regexp_full_match(trim(TaxiOut), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TaxiOut) AS DOUBLE) END AS TaxiOut,
    CASE WHEN Cancelled = '1' THEN TRUE WHEN Cancelled = '0' THEN FALSE END AS Cancelled,
    CancellationCode
  FROM flight_records
),
labelled AS (
  SELECT * FROM typed WHERE ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)
),
carriers AS (
  SELECT UniqueCarrier, count(*) AS lines,
         CAST(row_number() OVER (ORDER BY count(*) DESC, UniqueCarrier) - 1 AS DOUBLE) AS UniqueCarrierInt
  FROM labelled WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier
),
airport_coords AS (
  SELECT iata, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(lat) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(long), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(long) AS DOUBLE) END AS long FROM airports
),
timed_parts AS (
  SELECT *, CASE WHEN regexp_full_match(trim(Year), '[+-]?[0-9]+') THEN TRY_CAST(trim(Year) AS INTEGER) END AS y_i, CASE WHEN regexp_full_match(trim(Month), '[+-]?[0-9]+') THEN TRY_CAST(trim(Month) AS INTEGER) END AS m_i, CASE WHEN regexp_full_match(trim(DayOfMonth), '[+-]?[0-9]+') THEN TRY_CAST(trim(DayOfMonth) AS INTEGER) END AS d_i,
         CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN CAST(CRSDepTime AS INTEGER) END AS dep_v, CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN CAST(CRSArrTime AS INTEGER) END AS arr_v
  FROM labelled
),
timed AS (
  SELECT *,
    CAST((CASE WHEN y_i IS NOT NULL AND m_i IS NOT NULL AND d_i IS NOT NULL AND y_i BETWEEN 1 AND 9999 THEN TRY_CAST(printf('%04d-%02d-%02d', y_i, m_i, d_i) AS DATE) END - DATE '1970-01-01') * 86400 + (CASE WHEN dep_v = 2400 THEN 1440 WHEN dep_v // 100 <= 23 AND dep_v % 100 <= 59 THEN (dep_v // 100) * 60 + dep_v % 100 END) * 60 AS BIGINT) AS dep_seconds,
    CAST((CASE WHEN y_i IS NOT NULL AND m_i IS NOT NULL AND d_i IS NOT NULL AND y_i BETWEEN 1 AND 9999 THEN TRY_CAST(printf('%04d-%02d-%02d', y_i, m_i, d_i) AS DATE) END - DATE '1970-01-01') * 86400 + (CASE WHEN arr_v = 2400 THEN 1440 WHEN arr_v // 100 <= 23 AND arr_v % 100 <= 59 THEN (arr_v // 100) * 60 + arr_v % 100 END) * 60 AS BIGINT) AS arr_seconds
  FROM timed_parts
),
numeric AS (
  SELECT CASE WHEN regexp_full_match(trim(Month), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Month) AS DOUBLE) END AS Month, DayOfWeek,
    CAST(dep_seconds - 536457600 AS DOUBLE) AS CRSDepTime,
    CAST(arr_seconds - 536457600 AS DOUBLE) AS CRSArrTime,
    CRSElapsedTime, ArrDelay, DepDelay, Distance, TaxiOut, UniqueCarrier, Origin, Dest
  FROM timed
),
joined AS (
  SELECT n.Month, n.DayOfWeek, n.CRSDepTime, n.CRSArrTime, n.CRSElapsedTime, n.ArrDelay, n.DepDelay,
         n.Distance, n.TaxiOut, c.UniqueCarrierInt, o.lat AS OriginLat, o.long AS OriginLong,
         d.lat AS DestLat, d.long AS DestLong
  FROM numeric n
  LEFT JOIN carriers c ON n.UniqueCarrier = c.UniqueCarrier
  JOIN airport_coords o ON n.Origin = o.iata
  JOIN airport_coords d ON n.Dest = d.iata
),
clean AS (
  SELECT * FROM joined
  WHERE Month IS NOT NULL AND NOT isnan(Month) AND DayOfWeek IS NOT NULL AND NOT isnan(DayOfWeek) AND CRSDepTime IS NOT NULL AND NOT isnan(CRSDepTime) AND CRSArrTime IS NOT NULL AND NOT isnan(CRSArrTime) AND CRSElapsedTime IS NOT NULL AND NOT isnan(CRSElapsedTime) AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay) AND DepDelay IS NOT NULL AND NOT isnan(DepDelay) AND Distance IS NOT NULL AND NOT isnan(Distance) AND TaxiOut IS NOT NULL AND NOT isnan(TaxiOut) AND UniqueCarrierInt IS NOT NULL AND NOT isnan(UniqueCarrierInt) AND OriginLat IS NOT NULL AND NOT isnan(OriginLat) AND OriginLong IS NOT NULL AND NOT isnan(OriginLong) AND DestLat IS NOT NULL AND NOT isnan(DestLat) AND DestLong IS NOT NULL AND NOT isnan(DestLong)
)
SELECT stddev_samp(ArrDelay) AS stddev FROM clean
