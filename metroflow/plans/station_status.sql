-- Latest record per (station, line, direction): latest record time, then snapshot, then position;
-- {records} lists the snapshot records (DuckDB).
WITH r AS ({records})
SELECT station, line_id, direction,
       arg_max_null(record_time, {'t': record_time, 's': snapshot_id, 'i': item_index}) AS record_time,
       arg_max_null(CASE WHEN regexp_full_match(barvl, '[0-9]+') THEN TRY_CAST(barvl AS INTEGER) END,
                    {'t': record_time, 's': snapshot_id, 'i': item_index}) AS seconds_to_arrival,
       arg_max_null(CASE WHEN regexp_full_match(arvl_cd, '-?[0-9]+') THEN TRY_CAST(arvl_cd AS INTEGER) END,
                    {'t': record_time, 's': snapshot_id, 'i': item_index}) AS status_code,
       arg_max_null(train_no, {'t': record_time, 's': snapshot_id, 'i': item_index}) AS train_no,
       arg_max_null(terminus, {'t': record_time, 's': snapshot_id, 'i': item_index}) AS terminus,
       arg_max_null(message, {'t': record_time, 's': snapshot_id, 'i': item_index}) AS message
FROM r WHERE station IS NOT NULL AND station <> '' AND record_time IS NOT NULL
GROUP BY station, line_id, direction
