-- Hourly statistics keyed on the body's collection time, with delay against the usual level (DuckDB).
WITH parsed AS (
  SELECT snapshot_id, body, json_extract_string(body, '$.collection_time') AS ct_text
  FROM feed_snapshots
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
),
records AS (
  SELECT
    CASE WHEN regexp_full_match(ct_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(ct_text, '%Y-%m-%d %H:%M:%S') END AS ct,
    r ->> 'statnNm' AS station, r ->> 'arvlMsg3' AS prev_station,
    r ->> 'subwayId' AS line_id, r ->> 'updnLine' AS direction,
    COALESCE(CASE WHEN regexp_full_match(r ->> 'barvlDt', '[0-9]+') THEN TRY_CAST(r ->> 'barvlDt' AS INTEGER) END, 0) AS duration
  FROM parsed, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS t(r)
),
kept AS (
  SELECT CAST(ct AS DATE) AS date, CAST(hour(ct) AS INTEGER) AS hour, station, prev_station, line_id, direction, duration
  FROM records
  WHERE ct IS NOT NULL AND hour(ct) BETWEEN 5 AND 23
    AND station IS NOT NULL AND station <> ''
    AND prev_station IS NOT NULL AND prev_station <> '' AND prev_station NOT IN (' ', '종점')
),
grouped AS (
  SELECT date, hour, station, prev_station, line_id, direction,
         avg(duration) AS avg_duration, stddev_samp(duration) AS stddev_duration,
         CAST(count(*) AS BIGINT) AS sample_count, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek
  FROM kept GROUP BY date, hour, station, prev_station, line_id, direction
)
SELECT *, avg(avg_duration) OVER (PARTITION BY station, prev_station, line_id, direction, hour, dayofweek) AS baseline,
       avg_duration - avg(avg_duration) OVER (PARTITION BY station, prev_station, line_id, direction, hour, dayofweek) AS delay
FROM grouped
