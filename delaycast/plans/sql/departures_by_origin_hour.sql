-- Lines per origin and scheduled departure hour with mean taxi-out and departure delay.
WITH parsed AS (
  SELECT Origin, CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN CAST(CRSDepTime AS INTEGER) END AS dep_v, CASE WHEN regexp_full_match(trim(TaxiOut), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TaxiOut) AS DOUBLE) END AS taxi, CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DepDelay) AS DOUBLE) END AS dep
  FROM flight_records
),
timed AS (SELECT Origin, (CASE WHEN dep_v = 2400 THEN 1440 WHEN dep_v // 100 <= 23 AND dep_v % 100 <= 59 THEN (dep_v // 100) * 60 + dep_v % 100 END) AS dep_min, taxi, dep FROM parsed)
SELECT Origin, CAST((dep_min // 60) % 24 AS INTEGER) AS dep_hour, count(*) AS lines,
       avg(taxi) AS avg_taxi_out, avg(dep) AS avg_dep_delay
FROM timed
WHERE Origin IS NOT NULL AND dep_min IS NOT NULL
GROUP BY Origin, CAST((dep_min // 60) % 24 AS INTEGER)
