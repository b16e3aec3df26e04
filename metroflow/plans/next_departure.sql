-- Next scheduled train per request, origin line and direction, with the 10-minute fallback;
-- {departures} is the departures query (DuckDB).
WITH d AS ({departures}),
offs AS (
  SELECT station, line, day_type, direction, (CASE WHEN hour < 5 THEN hour + 24 ELSE hour END) * 3600 + minute * 60 AS off
  FROM d
),
req AS (
  SELECT r.request_id, r.origin, r.start_line, r.departure,
         CASE WHEN isodow(r.departure) = 7 OR CAST(r.departure AS DATE) IN (SELECT holiday_date FROM holidays) THEN 'sunday'
              WHEN isodow(r.departure) = 6 THEN 'saturday' ELSE 'weekday' END AS day_type,
         hour(r.departure) * 3600 + minute(r.departure) * 60 + second(r.departure) AS sec
  FROM trip_requests r
),
m AS (
  SELECT q.request_id, q.departure, q.day_type, q.sec, t.line, t.station, dir.direction
  FROM req q JOIN (SELECT DISTINCT station, line FROM timetables) t
    ON q.origin = t.station AND (q.start_line IS NULL OR q.start_line = t.line)
  CROSS JOIN (VALUES ('up'), ('down')) AS dir(direction)
),
nxt AS (
  SELECT m.request_id, m.line, m.direction, m.departure,
         min(o.off) FILTER (WHERE o.off >= m.sec) AS off
  FROM m LEFT JOIN offs o ON o.station = m.station AND o.line = m.line AND o.day_type = m.day_type
    AND o.direction = m.direction
  GROUP BY m.request_id, m.line, m.direction, m.departure
),
res AS (
  SELECT request_id, line, direction, departure, off IS NOT NULL AS from_timetable,
         CASE WHEN off IS NOT NULL THEN CAST(CAST(departure AS DATE) AS TIMESTAMP) + to_seconds(CAST(off AS BIGINT))
              ELSE date_trunc('minute', departure) + to_minutes(CAST((10 - minute(departure) % 10) % 10 AS BIGINT)) END
           AS next_departure
  FROM nxt
)
SELECT request_id, CAST(line AS INTEGER) AS line, direction, next_departure,
       CAST(greatest(0, (epoch_us(next_departure) - epoch_us(departure)) // 1000000) AS BIGINT) AS wait_seconds,
       from_timetable
FROM res
