-- Null count per column of the arrival log (DuckDB).
SELECT 'log_id' AS column_name, CAST(count(*) FILTER (WHERE "log_id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'call_time' AS column_name, CAST(count(*) FILTER (WHERE "call_time" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'row_num' AS column_name, CAST(count(*) FILTER (WHERE "row_num" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'selected_count' AS column_name, CAST(count(*) FILTER (WHERE "selected_count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'total_count' AS column_name, CAST(count(*) FILTER (WHERE "total_count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'subway_id' AS column_name, CAST(count(*) FILTER (WHERE "subway_id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'updn_line' AS column_name, CAST(count(*) FILTER (WHERE "updn_line" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'train_line_nm' AS column_name, CAST(count(*) FILTER (WHERE "train_line_nm" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'statn_fid' AS column_name, CAST(count(*) FILTER (WHERE "statn_fid" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'statn_tid' AS column_name, CAST(count(*) FILTER (WHERE "statn_tid" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'statn_id' AS column_name, CAST(count(*) FILTER (WHERE "statn_id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'statn_nm' AS column_name, CAST(count(*) FILTER (WHERE "statn_nm" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'trnsit_co' AS column_name, CAST(count(*) FILTER (WHERE "trnsit_co" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'ordkey' AS column_name, CAST(count(*) FILTER (WHERE "ordkey" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'subway_list' AS column_name, CAST(count(*) FILTER (WHERE "subway_list" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'statn_list' AS column_name, CAST(count(*) FILTER (WHERE "statn_list" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'btrain_sttus' AS column_name, CAST(count(*) FILTER (WHERE "btrain_sttus" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'barvl_dt' AS column_name, CAST(count(*) FILTER (WHERE "barvl_dt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'btrain_no' AS column_name, CAST(count(*) FILTER (WHERE "btrain_no" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'bstatn_nm' AS column_name, CAST(count(*) FILTER (WHERE "bstatn_nm" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'recptn_dt' AS column_name, CAST(count(*) FILTER (WHERE "recptn_dt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'arvl_msg2' AS column_name, CAST(count(*) FILTER (WHERE "arvl_msg2" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'arvl_msg3' AS column_name, CAST(count(*) FILTER (WHERE "arvl_msg3" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
UNION ALL SELECT 'arvl_cd' AS column_name, CAST(count(*) FILTER (WHERE "arvl_cd" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM arrival_log
