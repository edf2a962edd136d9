-- Airport codes listed more than once, with copies and distinct coordinate pairs.
WITH pairs AS (SELECT iata, lat, long, count(*) AS n FROM airports GROUP BY iata, lat, long)
SELECT iata, CAST(sum(n) AS BIGINT) AS copies, count(*) AS coordinates
FROM pairs GROUP BY iata HAVING sum(n) >= 2
