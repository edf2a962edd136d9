-- Each distinct take-off report with its matching labelled lines and agreed arrival delay.
WITH reports AS (SELECT DISTINCT * FROM departure_feed),
parts AS (
  SELECT CASE WHEN regexp_full_match(trim(Year), '[+-]?[0-9]+') THEN TRY_CAST(trim(Year) AS INTEGER) END AS y_i, CASE WHEN regexp_full_match(trim(Month), '[+-]?[0-9]+') THEN TRY_CAST(trim(Month) AS INTEGER) END AS m_i, CASE WHEN regexp_full_match(trim(DayofMonth), '[+-]?[0-9]+') THEN TRY_CAST(trim(DayofMonth) AS INTEGER) END AS d_i, UniqueCarrier, FlightNum, Origin,
         CASE WHEN regexp_full_match(trim(CRSDepTime), '[+-]?[0-9]+') THEN TRY_CAST(trim(CRSDepTime) AS INTEGER) END AS dep, CASE WHEN regexp_full_match(trim(ArrDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ArrDelay) AS DOUBLE) END AS arr
  FROM flight_records
),
lines AS (SELECT CASE WHEN y_i IS NOT NULL AND m_i IS NOT NULL AND d_i IS NOT NULL AND y_i BETWEEN 1 AND 9999 THEN TRY_CAST(printf('%04d-%02d-%02d', y_i, m_i, d_i) AS DATE) END AS d, UniqueCarrier, FlightNum, Origin, dep, arr FROM parts WHERE arr IS NOT NULL),
outcomes AS (
  SELECT d, UniqueCarrier, FlightNum, Origin, dep, count(*) AS m, min(arr) AS lo, max(arr) AS hi
  FROM lines GROUP BY d, UniqueCarrier, FlightNum, Origin, dep
)
SELECT r.event_id, r.origin, r.dep_delay, CAST(coalesce(o.m, 0) AS BIGINT) AS matches,
       CASE WHEN o.lo = o.hi THEN o.lo END AS arr_delay
FROM reports r
LEFT JOIN outcomes o
  ON r.flight_date = o.d AND r.carrier = o.UniqueCarrier AND r.flight_num = o.FlightNum
 AND r.origin = o.Origin AND r.crs_dep_time = o.dep
