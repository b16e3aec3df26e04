-- Hourly windows by record time per segment, line and direction: mean, min, max and count;
-- {records} lists the snapshot records (DuckDB).
WITH r AS ({records})
SELECT CAST(date_trunc('hour', record_time) AS TIMESTAMP) AS window_start, station, prev_station, line_id, direction,
       avg(dur) AS avg_duration, CAST(min(dur) AS INTEGER) AS min_duration, CAST(max(dur) AS INTEGER) AS max_duration,
       CAST(count(*) AS BIGINT) AS sample_count
FROM (SELECT *, COALESCE(CASE WHEN regexp_full_match(barvl, '[0-9]+') THEN TRY_CAST(barvl AS INTEGER) END, 0) AS dur FROM r)
WHERE record_time IS NOT NULL AND hour(record_time) BETWEEN 5 AND 23
  AND station IS NOT NULL AND station <> ''
  AND prev_station IS NOT NULL AND prev_station <> '' AND prev_station NOT IN (' ', '종점')
GROUP BY 1, 2, 3, 4, 5
