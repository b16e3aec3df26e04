-- The 100000 most recent arrival rows by poll time, then log id (DuckDB).
SELECT * FROM arrival_log ORDER BY call_time DESC, log_id DESC LIMIT 100000
