-- Durations far from the scheduled run time replaced by the schedule (DuckDB).
WITH rows AS (
  SELECT line, seq, station,
         CASE WHEN regexp_full_match(trim(run_time, E' \t\n\r'), '[0-9]+:[0-9]+')
              THEN CAST(split_part(trim(run_time, E' \t\n\r'), ':', 1) AS INTEGER) * 60
                 + CAST(split_part(trim(run_time, E' \t\n\r'), ':', 2) AS INTEGER)
              ELSE 0 END AS secs
  FROM network_stations
),
pairs AS (
  SELECT line, lag(station) OVER (PARTITION BY line ORDER BY seq) AS a, station AS b, secs FROM rows
),
segs AS (
  SELECT b AS station, a AS prev_station, line, CASE WHEN line = 2 THEN '외선' ELSE '하행' END AS direction,
         CASE WHEN secs > 0 THEN secs END AS schedule FROM pairs WHERE a IS NOT NULL
  UNION ALL
  SELECT a, b, line, CASE WHEN line = 2 THEN '내선' ELSE '상행' END, CASE WHEN secs > 0 THEN secs END
  FROM pairs WHERE a IS NOT NULL
),
sched AS (SELECT station, prev_station, direction, line, min(schedule) AS schedule FROM segs GROUP BY ALL)
SELECT l.log_id, l.barvl_dt AS duration, CAST(s.schedule AS INTEGER) AS schedule,
       CAST(CASE WHEN l.barvl_dt IS NOT NULL AND s.schedule IS NOT NULL AND abs(l.barvl_dt - s.schedule) >= 60
                 THEN s.schedule ELSE l.barvl_dt END AS INTEGER) AS repaired
FROM arrival_log l LEFT JOIN sched s
  ON l.statn_nm = s.station AND l.arvl_msg3 = s.prev_station AND l.updn_line = s.direction AND l.subway_id = s.line + 1000
