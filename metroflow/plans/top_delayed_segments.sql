-- Ten station pairs with the highest mean delay in the week before 2024-05-27; {delay_stats} is the
-- hourly delay statistics query (DuckDB).
WITH s AS ({delay_stats}),
g AS (
  SELECT station, prev_station, avg(delay) AS mean_delay, CAST(count(*) AS BIGINT) AS rows
  FROM s WHERE date >= DATE '2024-05-27' - INTERVAL 7 DAY AND date < DATE '2024-05-27'
  GROUP BY station, prev_station
)
SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC NULLS LAST, station, prev_station) AS INTEGER) AS rank,
       station, prev_station, mean_delay, rows
FROM g ORDER BY rank LIMIT 10
