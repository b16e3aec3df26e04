-- Station-level directed edges weighted by the later row's run time; highest line wins (DuckDB).
WITH rows AS (
  SELECT line, seq, station,
         CASE WHEN regexp_full_match(trim(run_time, E' \t\n\r'), '[0-9]+:[0-9]+')
              THEN CAST(split_part(trim(run_time, E' \t\n\r'), ':', 1) AS INTEGER) * 60
                 + CAST(split_part(trim(run_time, E' \t\n\r'), ':', 2) AS INTEGER)
              ELSE 0 END AS secs
  FROM network_stations
),
pairs AS (
  SELECT line, lag(station) OVER (PARTITION BY line ORDER BY seq) AS a, station AS b, seq AS b_seq, secs
  FROM rows
),
cand AS (
  SELECT a AS src, b AS dst, line, b_seq, secs FROM pairs WHERE a IS NOT NULL AND secs > 0
  UNION ALL
  SELECT b, a, line, b_seq, secs FROM pairs WHERE a IS NOT NULL AND secs > 0
)
SELECT src, dst, CAST(arg_max(secs, line * 100000 + b_seq) AS INTEGER) AS seconds,
       CAST(arg_max(line, line * 100000 + b_seq) AS INTEGER) AS line
FROM cand GROUP BY src, dst
