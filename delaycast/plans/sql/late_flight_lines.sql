-- Lines describing an earlier month than the month most lines of their file describe.
WITH lines AS (
  SELECT src_file, src_line, CASE WHEN regexp_full_match(trim(Year), '[+-]?[0-9]+') THEN TRY_CAST(trim(Year) AS INTEGER) END AS flight_year, CASE WHEN regexp_full_match(trim(Month), '[+-]?[0-9]+') THEN TRY_CAST(trim(Month) AS INTEGER) END AS flight_month FROM flight_records
),
valid AS (SELECT * FROM lines WHERE flight_year IS NOT NULL AND flight_month IS NOT NULL),
per AS (SELECT src_file, flight_year, flight_month, count(*) AS n FROM valid GROUP BY src_file, flight_year, flight_month),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY n DESC, flight_year DESC, flight_month DESC) AS r FROM per
),
file_month AS (SELECT src_file, flight_year AS file_year, flight_month AS file_month FROM ranked WHERE r = 1)
SELECT v.src_file, v.src_line, v.flight_year, v.flight_month, m.file_year, m.file_month
FROM valid v JOIN file_month m ON v.src_file = m.src_file
WHERE v.flight_year < m.file_year OR (v.flight_year = m.file_year AND v.flight_month < m.file_month)
