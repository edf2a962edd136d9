-- Natural keys seen with two or more distinct versions of the flight fields.
WITH versions AS (
  SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, CRSDepTime, count(*) AS n
  FROM flight_records
  GROUP BY Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum, ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
)
SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, CRSDepTime, count(*) AS versions, CAST(sum(n) AS BIGINT) AS lines
FROM versions
GROUP BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, CRSDepTime
HAVING count(*) >= 2
