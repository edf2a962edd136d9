-- Airport rows with a missing, unparsable or off-globe coordinate.
WITH p AS (SELECT iata, lat, long, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(lat) AS DOUBLE) END AS la, CASE WHEN regexp_full_match(trim(long), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(long) AS DOUBLE) END AS lo FROM airports),
f AS (SELECT *, (la IS NULL OR la < -90 OR la > 90) AS bl, (lo IS NULL OR lo < -180 OR lo > 180) AS bo FROM p)
SELECT iata, lat, long, CASE WHEN bl AND bo THEN 'both' WHEN bl THEN 'lat' ELSE 'long' END AS problem
FROM f WHERE bl OR bo
