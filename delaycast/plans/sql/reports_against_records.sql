-- Per report whether a flight line matches, and the columns whose value no matching line holds.
WITH reports AS (SELECT DISTINCT * FROM departure_feed),
lines AS (
  SELECT *, CASE WHEN regexp_full_match(trim(Year), '[+-]?[0-9]+') THEN TRY_CAST(trim(Year) AS INTEGER) END AS y, CASE WHEN regexp_full_match(trim(Month), '[+-]?[0-9]+') THEN TRY_CAST(trim(Month) AS INTEGER) END AS m, CASE WHEN regexp_full_match(trim(DayofMonth), '[+-]?[0-9]+') THEN TRY_CAST(trim(DayofMonth) AS INTEGER) END AS d, CASE WHEN regexp_full_match(trim(CRSDepTime), '[+-]?[0-9]+') THEN TRY_CAST(trim(CRSDepTime) AS INTEGER) END AS dep FROM flight_records
),
dated AS (SELECT *, CASE WHEN y BETWEEN 1 AND 9999 AND m IS NOT NULL AND d IS NOT NULL THEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS flight_day FROM lines),
compared AS (
  SELECT r.event_id, bool_or(l.src_file IS NOT NULL) AS matched,
    bool_or(r.dest IS NOT DISTINCT FROM l.Dest) AS same_dest,
    bool_or(r.day_of_week IS NOT DISTINCT FROM (CASE WHEN regexp_full_match(trim(l.DayOfWeek), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(l.DayOfWeek) AS DOUBLE) END)) AS same_day_of_week,
    bool_or(r.crs_arr_time IS NOT DISTINCT FROM (CASE WHEN regexp_full_match(trim(l.CRSArrTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(l.CRSArrTime) AS DOUBLE) END)) AS same_crs_arr_time,
    bool_or(r.crs_elapsed_time IS NOT DISTINCT FROM (CASE WHEN regexp_full_match(trim(l.CRSElapsedTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(l.CRSElapsedTime) AS DOUBLE) END)) AS same_crs_elapsed_time,
    bool_or(r.dep_delay IS NOT DISTINCT FROM (CASE WHEN regexp_full_match(trim(l.DepDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(l.DepDelay) AS DOUBLE) END)) AS same_dep_delay,
    bool_or(r.taxi_out IS NOT DISTINCT FROM (CASE WHEN regexp_full_match(trim(l.TaxiOut), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(l.TaxiOut) AS DOUBLE) END)) AS same_taxi_out,
    bool_or(r.distance IS NOT DISTINCT FROM (CASE WHEN regexp_full_match(trim(l.Distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(l.Distance) AS DOUBLE) END)) AS same_distance
  FROM reports r LEFT JOIN dated l
    ON r.flight_date = l.flight_day AND r.carrier = l.UniqueCarrier AND r.flight_num = l.FlightNum AND r.origin = l.Origin AND r.crs_dep_time = l.dep
  GROUP BY r.event_id
)
SELECT event_id, matched, CASE WHEN matched THEN list_filter([CASE WHEN NOT same_dest THEN 'dest' END, CASE WHEN NOT same_day_of_week THEN 'day_of_week' END, CASE WHEN NOT same_crs_arr_time THEN 'crs_arr_time' END, CASE WHEN NOT same_crs_elapsed_time THEN 'crs_elapsed_time' END, CASE WHEN NOT same_dep_delay THEN 'dep_delay' END, CASE WHEN NOT same_taxi_out THEN 'taxi_out' END, CASE WHEN NOT same_distance THEN 'distance' END], lambda x: x IS NOT NULL) END AS differing FROM compared
