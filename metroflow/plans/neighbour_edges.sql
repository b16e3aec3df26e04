-- Symmetric edges from each row's first previous and first next station, weight 1 (DuckDB).
WITH ends AS (
  SELECT station, next_stations[1] AS other FROM network_stations WHERE len(next_stations) > 0
  UNION ALL
  SELECT station, prev_stations[1] FROM network_stations WHERE len(prev_stations) > 0
)
SELECT DISTINCT src, dst, 1 AS weight FROM (
  SELECT station AS src, other AS dst FROM ends WHERE other IS NOT NULL
  UNION ALL
  SELECT other, station FROM ends WHERE other IS NOT NULL)
