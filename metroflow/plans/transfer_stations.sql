-- Stations with their sorted distinct lines (DuckDB).
SELECT station, list_sort(list_distinct(list(CAST(line AS INTEGER)))) AS lines,
       CAST(count(DISTINCT line) AS INTEGER) AS line_count, count(DISTINCT line) >= 2 AS is_transfer
FROM network_stations GROUP BY station
