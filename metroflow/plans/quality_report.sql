-- Six data-quality rules over the fact table; {facts} is the fact-table query (DuckDB).
WITH facts AS ({facts}),
totals AS (
  SELECT CAST(count(*) AS DOUBLE) AS row_count,
         avg(CASE WHEN station IS NOT NULL AND station <> '' THEN 1.0 ELSE 0.0 END) AS station_complete,
         avg(CASE WHEN prev_station IS NOT NULL AND prev_station <> '' THEN 1.0 ELSE 0.0 END) AS prev_station_complete,
         CAST(avg(avg_duration) AS DOUBLE) AS mean_duration,
         avg(CASE WHEN hour BETWEEN 5 AND 23 THEN 1.0 ELSE 0.0 END) AS hour_range
  FROM facts
),
keys AS (SELECT count(*) AS n FROM facts GROUP BY station, prev_station, date, hour),
uniq AS (SELECT CAST(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(sum(n), 0) AS key_uniqueness FROM keys)
SELECT 'row_count' AS rule, row_count AS observed, COALESCE(row_count > 1000, false) AS passed FROM totals
UNION ALL SELECT 'station_complete', station_complete, COALESCE(station_complete = 1.0, false) FROM totals
UNION ALL SELECT 'prev_station_complete', prev_station_complete, COALESCE(prev_station_complete = 1.0, false) FROM totals
UNION ALL SELECT 'mean_duration', mean_duration, COALESCE(mean_duration BETWEEN 30 AND 300, false) FROM totals
UNION ALL SELECT 'hour_range', hour_range, COALESCE(hour_range = 1.0, false) FROM totals
UNION ALL SELECT 'key_uniqueness', key_uniqueness, COALESCE(key_uniqueness > 0.95, false) FROM uniq
