-- Fact rows of the busiest (station, direction) in April 2024; {facts} is the fact-table query (DuckDB).
WITH facts AS ({facts}),
pick AS (
  SELECT station, direction FROM facts GROUP BY station, direction
  ORDER BY count(*) DESC, station, direction LIMIT 1
)
SELECT f.* FROM facts f JOIN pick p ON f.station = p.station AND f.direction = p.direction
WHERE f.date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
