-- Station ids of request origins and destinations: exact name, pinned line, lowest line then seq (DuckDB).
SELECT r.request_id,
  (SELECT n.station_id FROM network_stations n WHERE n.station = r.origin
     AND (r.start_line IS NULL OR n.line = r.start_line) ORDER BY n.line, n.seq LIMIT 1) AS origin_id,
  (SELECT n.station_id FROM network_stations n WHERE n.station = r.destination
     AND (r.end_line IS NULL OR n.line = r.end_line) ORDER BY n.line, n.seq LIMIT 1) AS destination_id
FROM trip_requests r
