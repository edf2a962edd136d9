-- Taxi-out lines, mean and largest value per origin airport.
WITH parsed AS (SELECT Origin, CASE WHEN regexp_full_match(trim(TaxiOut), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TaxiOut) AS DOUBLE) END AS taxi FROM flight_records)
SELECT Origin, count(*) AS lines, avg(taxi) AS avg_taxi_out, max(taxi) AS max_taxi_out
FROM parsed
WHERE Origin IS NOT NULL AND taxi IS NOT NULL AND NOT isnan(taxi)
GROUP BY Origin
