-- Scheduled clock texts counted by form, plus arrivals before departure on the clock.
WITH forms AS (
  SELECT 'CRSDepTime' AS col, CASE WHEN CRSDepTime IS NULL THEN 'missing' WHEN NOT regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN 'not_digits' WHEN TRY_CAST(CRSDepTime AS INTEGER) = 2400 THEN 'next_midnight' WHEN TRY_CAST(CRSDepTime AS INTEGER) // 100 > 23 OR TRY_CAST(CRSDepTime AS INTEGER) % 100 > 59 THEN 'bad_clock' WHEN length(CRSDepTime) <= 2 THEN 'digits_1_2' WHEN length(CRSDepTime) = 3 THEN 'digits_3' ELSE 'digits_4' END AS form FROM flight_records
  UNION ALL
  SELECT 'CRSArrTime' AS col, CASE WHEN CRSArrTime IS NULL THEN 'missing' WHEN NOT regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN 'not_digits' WHEN TRY_CAST(CRSArrTime AS INTEGER) = 2400 THEN 'next_midnight' WHEN TRY_CAST(CRSArrTime AS INTEGER) // 100 > 23 OR TRY_CAST(CRSArrTime AS INTEGER) % 100 > 59 THEN 'bad_clock' WHEN length(CRSArrTime) <= 2 THEN 'digits_1_2' WHEN length(CRSArrTime) = 3 THEN 'digits_3' ELSE 'digits_4' END AS form FROM flight_records
),
grid AS (SELECT c.col, f.form FROM (VALUES ('CRSDepTime'), ('CRSArrTime')) c(col), (VALUES ('missing'), ('not_digits'), ('next_midnight'), ('bad_clock'), ('digits_1_2'), ('digits_3'), ('digits_4')) f(form)),
counts AS (SELECT col, form, count(*) AS lines FROM forms GROUP BY col, form),
clocks AS (SELECT CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') THEN CAST(CRSDepTime AS INTEGER) END AS dep_v, CASE WHEN regexp_full_match(CRSArrTime, '[0-9]{1,4}') THEN CAST(CRSArrTime AS INTEGER) END AS arr_v FROM flight_records),
minutes AS (SELECT CASE WHEN dep_v = 2400 THEN 1440 WHEN dep_v // 100 <= 23 AND dep_v % 100 <= 59 THEN (dep_v // 100) * 60 + dep_v % 100 END AS dm, CASE WHEN arr_v = 2400 THEN 1440 WHEN arr_v // 100 <= 23 AND arr_v % 100 <= 59 THEN (arr_v // 100) * 60 + arr_v % 100 END AS am FROM clocks)
SELECT g.col AS "column", g.form, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines
FROM grid g LEFT JOIN counts c ON g.col = c.col AND g.form = c.form
UNION ALL
SELECT 'both', 'arrival_before_departure', count(*) FROM minutes WHERE dm IS NOT NULL AND am IS NOT NULL AND am < dm
