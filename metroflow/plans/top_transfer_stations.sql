-- Twenty stations with the most lines, ties by name (DuckDB).
WITH s AS (
  SELECT station, list_sort(list_distinct(list(CAST(line AS INTEGER)))) AS lines,
         CAST(count(DISTINCT line) AS INTEGER) AS line_count
  FROM network_stations GROUP BY station
)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, station) AS INTEGER) AS rank, station, line_count, lines
FROM s ORDER BY rank LIMIT 20
