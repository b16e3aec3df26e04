-- Five-minute collector health with silent periods, the two-period error alarm and low volume (DuckDB).
WITH p AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, started_at) AS period_start, count(*) AS invocations,
         count(*) FILTER (WHERE status IN ('error', 'timeout')) AS errors,
         COALESCE(sum(records), 0) AS records, avg(duration_ms) AS avg_duration_ms
  FROM poll_log GROUP BY 1
),
grid AS (
  SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 5 MINUTE)) AS period_start FROM p
),
filled AS (
  SELECT g.period_start, CAST(COALESCE(p.invocations, 0) AS BIGINT) AS invocations,
         CAST(COALESCE(p.errors, 0) AS BIGINT) AS errors, CAST(COALESCE(p.records, 0) AS BIGINT) AS records,
         p.avg_duration_ms
  FROM grid g LEFT JOIN p USING (period_start)
)
SELECT period_start, invocations, errors, records, avg_duration_ms,
       errors > 3 AND COALESCE(lag(errors) OVER (ORDER BY period_start) > 3, false) AS error_alarm,
       records < 500 AS low_volume
FROM filled
