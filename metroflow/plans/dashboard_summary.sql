-- Hourly delay overview per line and over all lines; {delay_stats} is the delay-statistics query (DuckDB).
WITH stats AS (SELECT * REPLACE (round(delay, 6) AS delay) FROM ({delay_stats})),
levels AS (
  SELECT 'line' AS level, line_id AS line, * FROM stats
  UNION ALL SELECT 'network', NULL, * FROM stats
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, hour, level, line ORDER BY delay DESC, station, prev_station) AS place FROM levels
)
SELECT date, hour, level, line AS line_id, CAST(count(*) AS BIGINT) AS segments, CAST(sum(sample_count) AS BIGINT) AS records,
       avg(delay) AS mean_delay, avg(CASE WHEN delay > 10 THEN 1.0 ELSE 0.0 END) AS delayed_share,
       avg(CASE WHEN delay > 30 THEN 1.0 ELSE 0.0 END) AS severe_share,
       max(station) FILTER (WHERE place = 1) AS worst_station, max(prev_station) FILTER (WHERE place = 1) AS worst_prev_station,
       max(delay) AS worst_delay
FROM ranked GROUP BY date, hour, level, line
