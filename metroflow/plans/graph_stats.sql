-- Size figures of the line-expanded routing graph (DuckDB).
WITH rows AS (
  SELECT line, seq, station,
         CASE WHEN regexp_full_match(trim(run_time, E' \t\n\r'), '[0-9]+:[0-9]+')
              THEN CAST(split_part(trim(run_time, E' \t\n\r'), ':', 1) AS INTEGER) * 60
                 + CAST(split_part(trim(run_time, E' \t\n\r'), ':', 2) AS INTEGER)
              ELSE 0 END AS secs
  FROM network_stations
),
pairs AS (SELECT line, lag(station) OVER (PARTITION BY line ORDER BY seq) AS a, station AS b, secs FROM rows),
rides AS (
  SELECT a || '_' || line || '호선' AS src, b || '_' || line || '호선' AS dst, secs FROM pairs WHERE a IS NOT NULL AND secs > 0
  UNION ALL
  SELECT b || '_' || line || '호선', a || '_' || line || '호선', secs FROM pairs WHERE a IS NOT NULL AND secs > 0
),
lines AS (SELECT DISTINCT station, line FROM network_stations),
transfers AS (
  SELECT x.station || '_' || x.line || '호선' AS src, y.station || '_' || y.line || '호선' AS dst,
         COALESCE((SELECT min(seconds) FROM transfer_overrides o WHERE o.station = x.station), 180) AS secs
  FROM lines x JOIN lines y ON x.station = y.station AND x.line <> y.line
),
edges AS (
  SELECT src, dst, min(secs) AS secs, bool_or(kind) AS is_transfer
  FROM (SELECT src, dst, secs, false AS kind FROM rides UNION ALL SELECT src, dst, secs, true FROM transfers)
  GROUP BY src, dst
),
ts AS (SELECT count(*) AS n FROM (SELECT station FROM network_stations GROUP BY station HAVING count(DISTINCT line) >= 2))
SELECT 'nodes' AS metric, CAST(count(*) AS DOUBLE) AS value FROM (SELECT DISTINCT station, line FROM network_stations)
UNION ALL SELECT 'stations', CAST(count(DISTINCT station) AS DOUBLE) FROM network_stations
UNION ALL SELECT 'ride_edges', CAST(count(*) FILTER (WHERE NOT is_transfer) AS DOUBLE) FROM edges
UNION ALL SELECT 'transfer_edges', CAST(count(*) FILTER (WHERE is_transfer) AS DOUBLE) FROM edges
UNION ALL SELECT 'transfer_stations', CAST(n AS DOUBLE) FROM ts
UNION ALL SELECT 'mean_edge_seconds', CAST(avg(secs) AS DOUBLE) FROM edges
UNION ALL SELECT 'rows_line_' || line, CAST(count(*) AS DOUBLE) FROM network_stations GROUP BY line
