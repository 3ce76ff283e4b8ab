-- append_log: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT * FROM file_load_log
UNION ALL
SELECT CAST(NULL AS BIGINT) AS seq_no, TIMESTAMP '2024-03-15 17:00:00' AS load_date, 'backfill_job' AS record_source,
       'EOD' AS system_id, 'DP001' AS data_package_id, CAST(NULL AS VARCHAR) AS file_id,
       CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS VARCHAR) AS file_path, CAST(NULL AS BIGINT) AS file_size,
       CAST(NULL AS VARCHAR) AS file_hk, CAST(NULL AS VARCHAR) AS file_hk_prev, 'N' AS file_modified_flag,
       CAST(extraction_date AS TIMESTAMP) AS file_creation_date, CAST(extraction_date AS TIMESTAMP) AS file_modification_date,
       strftime(extraction_date, '%Y%m%d') || '-00:00:00' || se AS file_extraction_id, CAST(extraction_date AS TIMESTAMP) AS file_extraction_date,
       CAST(NULL AS VARCHAR) AS file_copied_flag, CAST(NULL AS TIMESTAMP) AS file_copy_date,
       CAST(NULL AS VARCHAR) AS file_read_flag, TIMESTAMP '2024-03-15 17:00:00' AS file_read_date, 'N' AS file_processed_flag,
       CAST(NULL AS TIMESTAMP) AS file_processed_date, CAST(NULL AS VARCHAR) AS bv_processed_flag,
       CAST(NULL AS TIMESTAMP) AS bv_refresh_start_date, CAST(NULL AS TIMESTAMP) AS bv_refresh_end_date
FROM (SELECT * FROM (SELECT e.se, d.extraction_date, strftime(d.extraction_date, '%Y%m%d') || '-00:00:00' || e.se AS file_extraction_id FROM (SELECT se FROM markets WHERE active_flag = 'Y') e, (SELECT * FROM (SELECT CAST(lvl AS INTEGER) AS lvl, CAST(DATE '2024-03-15' - CAST(lvl AS INTEGER) AS DATE) AS extraction_date FROM range(1, 181) t(lvl)) s WHERE isodow(extraction_date) < 6 AND extraction_date NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)) d) c WHERE NOT EXISTS (SELECT 1 FROM file_load_log l WHERE l.data_package_id = 'DP001' AND l.file_extraction_id = c.file_extraction_id AND l.file_extraction_date = CAST(c.extraction_date AS TIMESTAMP)) AND CAST(c.extraction_date AS TIMESTAMP) NOT IN (SELECT file_extraction_date FROM file_load_log WHERE data_package_id = 'DP001' AND file_processed_flag = 'Y' AND contains(lower(file_extraction_id), lower(c.se)))) src
