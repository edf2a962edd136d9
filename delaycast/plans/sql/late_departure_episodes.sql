-- Spells of late departures of each origin, no two neighbours over two hours apart.
WITH late AS (SELECT DISTINCT event_id, origin, event_time, dep_delay FROM departure_feed WHERE dep_delay >= 15),
marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY origin ORDER BY event_time, event_id) <= INTERVAL 7200 SECONDS, FALSE) AS goes_on
  FROM late
),
numbered AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY origin ORDER BY event_time, event_id) AS episode FROM marked)
SELECT origin, min(event_time), max(event_time), count(*), sum(dep_delay), max(dep_delay) FROM numbered GROUP BY origin, episode
