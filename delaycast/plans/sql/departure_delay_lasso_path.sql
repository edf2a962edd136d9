-- Closed-form one-feature Lasso of arrival delay on departure delay for each regularisation value.
WITH typed AS (
  SELECT
    Year,
    Month,
    DayofMonth AS DayOfMonth,
    CASE WHEN regexp_full_match(trim(DayOfWeek), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DayOfWeek) AS DOUBLE) END AS DayOfWeek,
    CASE WHEN regexp_full_match(trim(DepTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DepTime) AS DOUBLE) END AS DepTime,
    CRSDepTime,
    CRSArrTime,
    UniqueCarrier,
    FlightNum,
    TailNum,
    CASE WHEN regexp_full_match(trim(CRSElapsedTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(CRSElapsedTime) AS DOUBLE) END AS CRSElapsedTime,
    CASE WHEN regexp_full_match(trim(ArrDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ArrDelay) AS DOUBLE) END AS ArrDelay,
    CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DepDelay) AS DOUBLE) END AS DepDelay,
    Origin,
    Dest,
    CASE WHEN regexp_full_match(trim(Distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Distance) AS DOUBLE) END AS Distance,
    CASE WHEN regexp_full_match(trim(TaxiOut), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TaxiOut) AS DOUBLE) END AS TaxiOut,
    CASE WHEN Cancelled = '1' THEN TRUE WHEN Cancelled = '0' THEN FALSE END AS Cancelled,
    CancellationCode
  FROM flight_records
),
labelled AS (
  SELECT * FROM typed WHERE ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)
),
rows_ AS (SELECT DepDelay AS x, ArrDelay AS y FROM labelled WHERE DepDelay IS NOT NULL AND NOT isnan(DepDelay)),
stats AS (SELECT covar_pop(x, y) AS c, stddev_pop(x) AS s, avg(x) AS mx, avg(y) AS my, count(*) AS n FROM rows_),
grid AS (SELECT unnest([0.1, 1.0, 10.0]) AS reg_param),
fit AS (SELECT g.reg_param, sign(st.c) * greatest(abs(st.c) / st.s - g.reg_param, 0) / st.s AS slope, st.mx, st.my, st.n FROM grid g, stats st)
SELECT CAST(reg_param AS DOUBLE) AS reg_param, slope, my - slope * mx AS intercept, n AS rows FROM fit
