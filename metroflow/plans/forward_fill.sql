-- Every series on an hourly grid from its first to last hour, gaps filled with the last earlier
-- value; {facts} is the fact-table query (DuckDB).
WITH f AS ({facts}),
obs AS (
  SELECT station, prev_station, line_id, direction, CAST(date AS TIMESTAMP) + to_hours(hour) AS ts, avg_duration AS observed
  FROM f
),
span AS (SELECT station, prev_station, line_id, direction, min(ts) AS lo, max(ts) AS hi FROM obs GROUP BY ALL),
grid AS (
  SELECT station, prev_station, line_id, direction, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM span
)
SELECT g.station, g.prev_station, g.line_id, g.direction, g.ts, o.observed,
       last_value(o.observed IGNORE NULLS) OVER (
         PARTITION BY g.station, g.prev_station, g.line_id, g.direction ORDER BY g.ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM grid g LEFT JOIN obs o
  ON g.station = o.station AND g.prev_station = o.prev_station AND g.line_id IS NOT DISTINCT FROM o.line_id
  AND g.direction IS NOT DISTINCT FROM o.direction AND g.ts = o.ts
