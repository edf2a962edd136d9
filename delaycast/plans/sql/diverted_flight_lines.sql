SELECT
    src_file, src_line, "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest",
    "CRSDepTime", "CRSArrTime",
    CASE WHEN regexp_full_match(trim("DepDelay"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim("DepDelay") AS DOUBLE) END AS "DepDelay",
    coalesce(regexp_full_match(trim("ArrDelay"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), FALSE) AS labelled
FROM flight_records
WHERE "Diverted" = '1'
