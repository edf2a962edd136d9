-- Flight lines whose origin or destination code is missing from the airport lookup.
WITH codes AS (SELECT DISTINCT iata FROM airports WHERE iata IS NOT NULL)
SELECT f.src_file, f.src_line, f.Origin, f.Dest,
  CASE WHEN o.iata IS NULL AND d.iata IS NULL THEN 'both' WHEN o.iata IS NULL THEN 'origin' ELSE 'dest' END AS missing
FROM flight_records f
LEFT JOIN codes o ON f.Origin = o.iata
LEFT JOIN codes d ON f.Dest = d.iata
WHERE o.iata IS NULL OR d.iata IS NULL
