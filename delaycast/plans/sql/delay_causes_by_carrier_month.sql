-- Late lines and delay minutes by cause per carrier and flight month.
WITH parsed AS (
  SELECT UniqueCarrier, CASE WHEN regexp_full_match(trim(Year), '[+-]?[0-9]+') THEN TRY_CAST(trim(Year) AS INTEGER) END AS year, CASE WHEN regexp_full_match(trim(Month), '[+-]?[0-9]+') THEN TRY_CAST(trim(Month) AS INTEGER) END AS month, CASE WHEN regexp_full_match(trim(ArrDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ArrDelay) AS DOUBLE) END AS arr,
         CASE WHEN regexp_full_match(trim(CarrierDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(CarrierDelay) AS DOUBLE) END AS carrier_minutes,
         CASE WHEN regexp_full_match(trim(WeatherDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(WeatherDelay) AS DOUBLE) END AS weather_minutes,
         CASE WHEN regexp_full_match(trim(NASDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(NASDelay) AS DOUBLE) END AS nas_minutes,
         CASE WHEN regexp_full_match(trim(SecurityDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(SecurityDelay) AS DOUBLE) END AS security_minutes,
         CASE WHEN regexp_full_match(trim(LateAircraftDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(LateAircraftDelay) AS DOUBLE) END AS late_aircraft_minutes
  FROM flight_records
)
SELECT UniqueCarrier, year, month, count(*) AS late_lines, sum(arr) AS arrival_delay_minutes,
       coalesce(sum(carrier_minutes), 0.0) AS carrier_minutes,
       coalesce(sum(weather_minutes), 0.0) AS weather_minutes,
       coalesce(sum(nas_minutes), 0.0) AS nas_minutes,
       coalesce(sum(security_minutes), 0.0) AS security_minutes,
       coalesce(sum(late_aircraft_minutes), 0.0) AS late_aircraft_minutes
FROM parsed
WHERE UniqueCarrier IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND arr >= 15
GROUP BY UniqueCarrier, year, month
