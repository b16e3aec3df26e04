-- Directed ride and transfer edges of the line-expanded routing graph; a repeated pair keeps the
-- cheapest (DuckDB).
WITH rows AS (
  SELECT line, seq, station,
         CASE WHEN regexp_full_match(trim(run_time, E' \t\n\r'), '[0-9]+:[0-9]+')
              THEN CAST(split_part(trim(run_time, E' \t\n\r'), ':', 1) AS INTEGER) * 60
                 + CAST(split_part(trim(run_time, E' \t\n\r'), ':', 2) AS INTEGER)
              ELSE 0 END AS secs
  FROM network_stations
),
pairs AS (SELECT line, lag(station) OVER (PARTITION BY line ORDER BY seq) AS a, station AS b, secs FROM rows),
lines AS (SELECT DISTINCT station, CAST(line AS INTEGER) AS line FROM network_stations),
cand AS (
  SELECT a AS s1, line AS l1, b AS s2, line AS l2, secs, false AS t FROM pairs WHERE a IS NOT NULL AND secs > 0
  UNION ALL
  SELECT b, line, a, line, secs, false FROM pairs WHERE a IS NOT NULL AND secs > 0
  UNION ALL
  SELECT x.station, x.line, y.station, y.line,
         COALESCE((SELECT min(seconds) FROM transfer_overrides o WHERE o.station = x.station), 180), true
  FROM lines x JOIN lines y ON x.station = y.station AND x.line <> y.line
),
named AS (
  SELECT s1 || '_' || l1 || '호선' AS src, s2 || '_' || l2 || '호선' AS dst, s1, l1, s2, l2, secs, t FROM cand
)
SELECT src, dst,
       arg_min(s1, {'s': secs, 't': t}) AS src_station, CAST(arg_min(l1, {'s': secs, 't': t}) AS INTEGER) AS src_line,
       arg_min(s2, {'s': secs, 't': t}) AS dst_station, CAST(arg_min(l2, {'s': secs, 't': t}) AS INTEGER) AS dst_line,
       CAST(min(secs) AS INTEGER) AS seconds, arg_min(t, {'s': secs, 't': t}) AS is_transfer
FROM named GROUP BY src, dst
