-- Airport codes with numeric coordinates, every lookup row kept.
SELECT iata, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(lat) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(long), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(long) AS DOUBLE) END AS long
FROM airports
