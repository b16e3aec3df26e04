-- Travel-time estimate of each requested station sequence from hourly segment durations plus 30 s
-- per leg; {facts} is the fact-table query (DuckDB).
WITH f AS ({facts}),
fc AS (
  SELECT station, prev_station, hour,
         arg_min(avg_duration, {'d': date, 'y': avg_duration}) AS yhat
  FROM f GROUP BY station, prev_station, hour
),
legs AS (
  SELECT request_id, CAST(hour(requested_at) AS INTEGER) AS hour, i AS pos, route[i + 1] AS a, route[i + 2] AS b
  FROM (SELECT *, unnest(range(len(route) - 1)) AS i FROM route_requests WHERE len(route) >= 2)
),
valued AS (
  SELECT l.request_id, l.pos, fc.yhat + 30 AS secs
  FROM legs l LEFT JOIN fc ON fc.station = l.b AND fc.prev_station = l.a AND fc.hour = l.hour
),
per AS (
  SELECT request_id, list(secs ORDER BY pos) AS leg_seconds FROM valued GROUP BY request_id
)
SELECT r.request_id, COALESCE(p.leg_seconds, CAST([] AS DOUBLE[])) AS leg_seconds,
       CAST(COALESCE(len(p.leg_seconds), 0) AS INTEGER) AS legs,
       CAST(COALESCE(len(list_filter(p.leg_seconds, lambda x: x IS NOT NULL)), 0) AS INTEGER) AS found_legs,
       CAST(COALESCE(list_sum(list_filter(p.leg_seconds, lambda x: x IS NOT NULL)), 0) AS DOUBLE) AS total_seconds
FROM route_requests r LEFT JOIN per p USING (request_id)
