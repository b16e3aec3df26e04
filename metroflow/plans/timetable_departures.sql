-- One row per scheduled departure of every stored timetable response; {elements} lists the hour
-- elements with their departure tokens (DuckDB).
WITH toks AS ({elements}),
numbered AS (
  SELECT station_id, station, line, day_type, direction, hour,
         unnest(list_transform(range(len(deps)), lambda i: {'pos': i, 'tok': deps[i + 1]})) AS d
  FROM toks
)
SELECT station_id, station, CAST(line AS INTEGER) AS line, day_type, direction, hour,
       CAST(d.pos AS INTEGER) AS position,
       CAST(regexp_extract(d.tok, '^([0-9]{1,2})', 1) AS INTEGER) AS minute,
       CASE WHEN contains(d.tok, '(') THEN regexp_extract(d.tok, '^[0-9]{1,2}\((.*)\)$', 1) END AS destination
FROM numbered
