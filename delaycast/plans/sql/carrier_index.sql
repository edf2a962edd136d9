-- Carriers numbered by labelled line count, ties by code.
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
)
SELECT UniqueCarrier, lines, UniqueCarrierInt FROM carriers
