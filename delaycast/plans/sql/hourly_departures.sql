-- Distinct take-off reports per origin and UTC hour of wheels-off.
WITH reports AS (SELECT DISTINCT * FROM departure_feed)
SELECT origin, date_trunc('hour', event_time) AS window_start, count(*) AS departures,
       avg(dep_delay) AS avg_dep_delay, max(dep_delay) AS max_dep_delay
FROM reports
GROUP BY origin, date_trunc('hour', event_time)
