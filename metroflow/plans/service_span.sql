-- Train count and first and last departure in service order (05:00 to 04:59) per station, day
-- type and direction; {departures} is the departures query (DuckDB).
WITH d AS ({departures}),
k AS (SELECT *, ((hour - 5 + 24) % 24) * 1000000 + minute * 10000 + position * 100 + hour AS svc FROM d)
SELECT station_id, CAST(any_value(line) AS INTEGER) AS line, day_type, direction, CAST(count(*) AS BIGINT) AS train_count,
       lpad(CAST(arg_min(hour, svc) AS VARCHAR), 2, '0') || ':' || lpad(CAST(arg_min(minute, svc) AS VARCHAR), 2, '0') AS first_departure,
       lpad(CAST(arg_max(hour, svc) AS VARCHAR), 2, '0') || ':' || lpad(CAST(arg_max(minute, svc) AS VARCHAR), 2, '0') AS last_departure,
       arg_min_null(destination, svc) AS first_destination, arg_max_null(destination, svc) AS last_destination
FROM k GROUP BY station_id, day_type, direction
