-- Daily hourly segment fact table from landed snapshots (DuckDB dialect).
WITH parsed AS (
  SELECT snapshot_id, object_key, body
  FROM feed_snapshots
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
),
records AS (
  SELECT
    make_date(CAST(regexp_extract(object_key, 'year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})', 1) AS INTEGER),
              CAST(regexp_extract(object_key, 'year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})', 2) AS INTEGER),
              CAST(regexp_extract(object_key, 'year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})', 3) AS INTEGER)) AS date,
    r ->> 'statnNm' AS station,
    r ->> 'arvlMsg3' AS prev_station,
    r ->> 'subwayId' AS line_id,
    r ->> 'updnLine' AS direction,
    COALESCE(CASE WHEN regexp_full_match(r ->> 'barvlDt', '[0-9]+') THEN TRY_CAST(r ->> 'barvlDt' AS INTEGER) END, 0) AS duration,
    TRY_CAST(regexp_extract(r ->> 'recptnDt', '^[^ ]* ([^:]*):', 1) AS INTEGER) AS hour
  FROM parsed, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS t(r)
),
kept AS (
  SELECT * FROM records
  WHERE hour BETWEEN 5 AND 23
    AND station IS NOT NULL AND station <> ''
    AND prev_station IS NOT NULL AND prev_station <> '' AND prev_station NOT IN (' ', '종점')
),
grouped AS (
  SELECT date, station, prev_station, line_id, direction, hour,
         round_even(avg(duration), 2) AS avg_duration,
         CAST(min(duration) AS INTEGER) AS min_duration,
         CAST(max(duration) AS INTEGER) AS max_duration,
         CAST(count(*) AS BIGINT) AS sample_count
  FROM kept
  GROUP BY ALL
)
SELECT g.*,
       CAST(isodow(g.date) - 1 AS INTEGER) AS dayofweek,
       isodow(g.date) - 1 >= 5 AS is_weekend,
       g.date IN (SELECT holiday_date FROM holidays WHERE etl_calendar) AS is_holiday,
       g.hour BETWEEN 7 AND 9 AS is_morning_rush,
       g.hour BETWEEN 18 AND 20 AS is_evening_rush
FROM grouped g
