-- Line and direction of each route's first leg (DuckDB).
WITH firsts AS (
  SELECT request_id, CASE WHEN len(route) >= 2 THEN route[1] END AS a, CASE WHEN len(route) >= 2 THEN route[2] END AS b
  FROM route_requests
),
m AS (
  SELECT f.request_id, x.line, x.seq AS a_seq, CASE WHEN y.seq = x.seq + 1 THEN 'down' ELSE 'up' END AS direction
  FROM firsts f JOIN network_stations x ON x.station = f.a
  JOIN network_stations y ON y.station = f.b AND y.line = x.line AND abs(y.seq - x.seq) = 1
)
SELECT f.request_id, CAST(arg_min(m.line, m.line * 100000 + m.a_seq) AS INTEGER) AS line,
       arg_min(m.direction, m.line * 100000 + m.a_seq) AS direction
FROM firsts f LEFT JOIN m ON m.request_id = f.request_id GROUP BY f.request_id
