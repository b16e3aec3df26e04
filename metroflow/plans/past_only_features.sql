-- Delay features from earlier hours of the same segment only; {facts} is the fact-table query (DuckDB).
WITH f AS (SELECT *, avg_duration AS duration FROM ({facts})),
known AS (
  SELECT date, hour, station, prev_station, line_id, direction, duration, dayofweek, is_weekend, is_holiday,
         is_morning_rush, is_evening_rush,
         lag(duration, 1) OVER seg AS duration_lag_1, lag(duration, 2) OVER seg AS duration_lag_2,
         lag(duration, 3) OVER seg AS duration_lag_3,
         avg(duration) OVER (seg ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS duration_rolling_mean_3,
         avg(duration) OVER (PARTITION BY station, prev_station, line_id, direction, hour, dayofweek ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual,
         avg(duration) OVER (PARTITION BY station, prev_station, line_id, direction, hour ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hist_avg_by_hour,
         avg(duration) OVER (PARTITION BY station, prev_station, line_id, direction, dayofweek ORDER BY date, hour
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hist_avg_by_dow
  FROM f WINDOW seg AS (PARTITION BY station, prev_station, line_id, direction ORDER BY date, hour)
)
SELECT * EXCLUDE (usual, hist_avg_by_hour, hist_avg_by_dow), usual AS avg_duration, hist_avg_by_hour, hist_avg_by_dow,
       duration - usual AS delay
FROM known
