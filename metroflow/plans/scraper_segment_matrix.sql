-- Per-date hourly mean seconds-to-arrival for every network segment (DuckDB).
WITH rows AS (SELECT line, seq, station FROM network_stations),
pairs AS (SELECT line, lag(station) OVER (PARTITION BY line ORDER BY seq) AS a, station AS b FROM rows),
segs AS (
  SELECT DISTINCT * FROM (
    SELECT b AS station, a AS prev_station, line, CASE WHEN line = 2 THEN '외선' ELSE '하행' END AS direction
    FROM pairs WHERE a IS NOT NULL
    UNION ALL
    SELECT a, b, line, CASE WHEN line = 2 THEN '내선' ELSE '상행' END FROM pairs WHERE a IS NOT NULL)
),
logs AS (
  SELECT CAST(call_time AS DATE) AS date,
         CAST(hour(CASE WHEN regexp_full_match(recptn_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                        THEN try_strptime(recptn_dt, '%Y-%m-%d %H:%M:%S') END) AS INTEGER) AS hour,
         statn_nm, arvl_msg3, barvl_dt
  FROM arrival_log
),
m AS (
  SELECT l.*, s.line, s.station, s.prev_station, s.direction FROM logs l
  JOIN segs s ON l.statn_nm = s.station AND l.arvl_msg3 = s.prev_station
  WHERE l.barvl_dt IS NOT NULL AND l.hour BETWEEN 5 AND 23
)
SELECT date, CAST(line AS INTEGER) AS line, station, prev_station, direction,
  avg(barvl_dt) FILTER (WHERE hour = 5) AS h05, avg(barvl_dt) FILTER (WHERE hour = 6) AS h06,
  avg(barvl_dt) FILTER (WHERE hour = 7) AS h07, avg(barvl_dt) FILTER (WHERE hour = 8) AS h08,
  avg(barvl_dt) FILTER (WHERE hour = 9) AS h09, avg(barvl_dt) FILTER (WHERE hour = 10) AS h10,
  avg(barvl_dt) FILTER (WHERE hour = 11) AS h11, avg(barvl_dt) FILTER (WHERE hour = 12) AS h12,
  avg(barvl_dt) FILTER (WHERE hour = 13) AS h13, avg(barvl_dt) FILTER (WHERE hour = 14) AS h14,
  avg(barvl_dt) FILTER (WHERE hour = 15) AS h15, avg(barvl_dt) FILTER (WHERE hour = 16) AS h16,
  avg(barvl_dt) FILTER (WHERE hour = 17) AS h17, avg(barvl_dt) FILTER (WHERE hour = 18) AS h18,
  avg(barvl_dt) FILTER (WHERE hour = 19) AS h19, avg(barvl_dt) FILTER (WHERE hour = 20) AS h20,
  avg(barvl_dt) FILTER (WHERE hour = 21) AS h21, avg(barvl_dt) FILTER (WHERE hour = 22) AS h22,
  avg(barvl_dt) FILTER (WHERE hour = 23) AS h23
FROM m GROUP BY date, line, station, prev_station, direction
