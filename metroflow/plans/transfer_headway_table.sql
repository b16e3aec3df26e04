-- Weekday 'up' headway per transfer station, line and period at the period's first hour;
-- {headways} is the hourly headway query (DuckDB).
WITH hb AS ({headways}),
ts AS (SELECT station FROM network_stations GROUP BY station HAVING count(DISTINCT line) >= 2),
st AS (SELECT DISTINCT n.station, n.station_id FROM network_stations n JOIN ts USING (station)),
tt AS (
  SELECT station_id, CAST(line AS INTEGER) AS line FROM timetables
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT'
),
b AS (SELECT st.station, st.station_id, tt.line FROM st JOIN tt USING (station_id)),
p AS (SELECT * FROM (VALUES ('morning_rush', 7), ('evening_rush', 18), ('daytime', 10), ('late_night', 21)) AS v(period, hour))
SELECT b.station, b.line, p.period, hb.headway_seconds
FROM b CROSS JOIN p
LEFT JOIN hb ON hb.station_id = b.station_id AND hb.day_type = 'weekday' AND hb.direction = 'up' AND hb.hour = p.hour
