-- Numeric hourly rows of the duration matrix, gaps filled with its overall mean; {matrix} is the matrix query (DuckDB).
WITH m AS ({matrix}),
long AS (
  SELECT date, line, station, prev_station, direction, CAST(substr(name, 2) AS INTEGER) AS hour, duration
  FROM m UNPIVOT INCLUDE NULLS (duration FOR name IN (COLUMNS('^h[0-9]+$')))
),
s AS (SELECT station, row_number() OVER (ORDER BY station) - 1 AS code FROM (SELECT DISTINCT station FROM m)),
p AS (SELECT prev_station, row_number() OVER (ORDER BY prev_station) - 1 AS code FROM (SELECT DISTINCT prev_station FROM m))
SELECT date, line, long.station, long.prev_station, direction, hour,
       COALESCE(duration, (SELECT avg(duration) FROM long)) AS duration, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
       CAST(s.code AS INTEGER) AS station_encoded, CAST(p.code AS INTEGER) AS prev_station_encoded
FROM long JOIN s ON long.station = s.station JOIN p ON long.prev_station = p.prev_station
