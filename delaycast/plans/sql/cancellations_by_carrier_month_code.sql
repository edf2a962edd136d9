-- Cancelled lines per carrier, flight month and cancellation code.
WITH parsed AS (
  SELECT UniqueCarrier, CASE WHEN regexp_full_match(trim(Year), '[+-]?[0-9]+') THEN TRY_CAST(trim(Year) AS INTEGER) END AS year, CASE WHEN regexp_full_match(trim(Month), '[+-]?[0-9]+') THEN TRY_CAST(trim(Month) AS INTEGER) END AS month, CancellationCode AS cancellation_code, Cancelled
  FROM flight_records
)
SELECT UniqueCarrier, year, month, cancellation_code, count(*) AS cancelled
FROM parsed
WHERE Cancelled = '1' AND UniqueCarrier IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY UniqueCarrier, year, month, cancellation_code
