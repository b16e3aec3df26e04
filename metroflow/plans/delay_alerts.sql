-- Unbroken runs of hours more than 30 s above the usual level; {delay_stats} is the delay-statistics query (DuckDB).
WITH severe AS (
  SELECT station, prev_station, line_id, direction, round(delay, 6) AS delay, CAST(date AS TIMESTAMP) + to_hours(hour) AS moment
  FROM ({delay_stats}) WHERE round(delay, 6) > 30
),
marked AS (
  SELECT *, COALESCE(moment - lag(moment) OVER w = INTERVAL 1 HOUR, false) AS goes_on FROM severe
  WINDOW w AS (PARTITION BY station, prev_station, line_id, direction ORDER BY moment)
),
runs AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (
    PARTITION BY station, prev_station, line_id, direction ORDER BY moment) AS run FROM marked
)
SELECT station, prev_station, line_id, direction, min(moment) AS started_at, max(moment) + INTERVAL 1 HOUR AS ended_at,
       CAST(count(*) AS INTEGER) AS hours, max(delay) AS peak_delay, arg_min(moment, {'d': -delay, 'moment': moment}) AS peak_at
FROM runs GROUP BY station, prev_station, line_id, direction, run
