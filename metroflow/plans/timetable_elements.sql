-- One row per hour element of every parseable timetable response, with its departure tokens (DuckDB).
WITH t AS (
  SELECT station_id, station, line, body FROM timetables
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.result') = 'OBJECT'
),
lists AS (
  SELECT t.station_id, t.station, t.line, d.day_type, d.direction,
         json_extract(t.body, '$.result.' || d.list_name || '.' || d.direction || '.time') AS times
  FROM t, (VALUES ('OrdList', 'weekday', 'up'), ('OrdList', 'weekday', 'down'),
                  ('SatList', 'saturday', 'up'), ('SatList', 'saturday', 'down'),
                  ('SunList', 'sunday', 'up'), ('SunList', 'sunday', 'down')) AS d(list_name, day_type, direction)
),
elems AS (
  SELECT station_id, station, line, day_type, direction, unnest(CAST(times AS JSON[])) AS e
  FROM lists WHERE json_type(times) = 'ARRAY'
),
toks AS (
  SELECT station_id, station, line, day_type, direction, TRY_CAST(e ->> 'Idx' AS INTEGER) AS hour,
         list_filter(string_split(COALESCE(e ->> 'list', ''), ' '), lambda x: regexp_full_match(x, '[0-9]{1,2}(\(.*\))?')) AS deps
  FROM elems
)
SELECT * FROM toks
