-- Effective headway per station, line, day kind and hour: timetable, then line table, then 300;
-- {headways} is the hourly headway query (DuckDB).
WITH hb AS ({headways}),
tt AS (
  SELECT station, CAST(line AS INTEGER) AS line, min(station_id) AS station_id FROM timetables
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT'
  GROUP BY station, line
),
grid AS (
  SELECT g.station, g.line, k.day_kind, CAST(h.range AS INTEGER) AS hour
  FROM (SELECT DISTINCT station, CAST(line AS INTEGER) AS line FROM network_stations) g,
       (VALUES ('weekday'), ('weekend')) AS k(day_kind), range(24) AS h
),
lh AS (
  SELECT CAST(line AS INTEGER) AS line, CASE WHEN day_kind = 'weekend' THEN 'weekend' ELSE category END AS band,
         max(CAST(floor(minutes * 60) AS INTEGER)) AS secs
  FROM line_headways WHERE floor(minutes * 60) > 0 GROUP BY 1, 2
)
SELECT grid.station, grid.line, grid.day_kind, grid.hour,
       CAST(CASE WHEN tt.station IS NOT NULL THEN COALESCE(hb.headway_seconds, 300) ELSE COALESCE(lh.secs, 300) END AS INTEGER)
         AS headway_seconds,
       CASE WHEN tt.station IS NOT NULL THEN 'timetable' WHEN lh.secs IS NOT NULL THEN 'line' ELSE 'default' END AS source
FROM grid
LEFT JOIN tt ON tt.station = grid.station AND tt.line = grid.line
LEFT JOIN hb ON hb.station_id = tt.station_id AND hb.direction = 'up' AND hb.hour = grid.hour
  AND hb.day_type = CASE WHEN grid.day_kind = 'weekday' THEN 'weekday' ELSE 'sunday' END
LEFT JOIN lh ON lh.line = grid.line AND lh.band = CASE WHEN grid.day_kind = 'weekend' THEN 'weekend'
  WHEN grid.hour IN (7, 8, 18, 19) THEN 'rush_hour' WHEN grid.hour >= 22 OR grid.hour < 5 THEN 'late_night' ELSE 'normal' END
