-- register_today: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT * FROM (SELECT l.seq_no, CASE WHEN (l.data_package_id = 'DP001' AND l.file_extraction_id IN (SELECT strftime(DATE '2024-03-15', '%Y%m%d') || '-00:00:00' || se AS id FROM (SELECT se, DATE '2024-03-15' AS extraction_date FROM markets WHERE active_flag = 'Y' AND isodow(DATE '2024-03-15') < 6 AND DATE '2024-03-15' NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)) t)) THEN TIMESTAMP '2024-03-15 17:00:00' ELSE l.load_date END AS load_date, l.record_source, l.system_id, l.data_package_id, l.file_id, l.file_name, l.file_path, l.file_size, l.file_hk, l.file_hk_prev, CASE WHEN (l.data_package_id = 'DP001' AND l.file_extraction_id IN (SELECT strftime(DATE '2024-03-15', '%Y%m%d') || '-00:00:00' || se AS id FROM (SELECT se, DATE '2024-03-15' AS extraction_date FROM markets WHERE active_flag = 'Y' AND isodow(DATE '2024-03-15') < 6 AND DATE '2024-03-15' NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)) t)) THEN 'Y' ELSE l.file_modified_flag END AS file_modified_flag, l.file_creation_date, CASE WHEN (l.data_package_id = 'DP001' AND l.file_extraction_id IN (SELECT strftime(DATE '2024-03-15', '%Y%m%d') || '-00:00:00' || se AS id FROM (SELECT se, DATE '2024-03-15' AS extraction_date FROM markets WHERE active_flag = 'Y' AND isodow(DATE '2024-03-15') < 6 AND DATE '2024-03-15' NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)) t)) THEN TIMESTAMP '2024-03-15 17:00:00' ELSE l.file_modification_date END AS file_modification_date, l.file_extraction_id, l.file_extraction_date, l.file_copied_flag, l.file_copy_date, l.file_read_flag, CASE WHEN (l.data_package_id = 'DP001' AND l.file_extraction_id IN (SELECT strftime(DATE '2024-03-15', '%Y%m%d') || '-00:00:00' || se AS id FROM (SELECT se, DATE '2024-03-15' AS extraction_date FROM markets WHERE active_flag = 'Y' AND isodow(DATE '2024-03-15') < 6 AND DATE '2024-03-15' NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)) t)) THEN TIMESTAMP '2024-03-15 17:00:00' ELSE l.file_read_date END AS file_read_date, CASE WHEN (l.data_package_id = 'DP001' AND l.file_extraction_id IN (SELECT strftime(DATE '2024-03-15', '%Y%m%d') || '-00:00:00' || se AS id FROM (SELECT se, DATE '2024-03-15' AS extraction_date FROM markets WHERE active_flag = 'Y' AND isodow(DATE '2024-03-15') < 6 AND DATE '2024-03-15' NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)) t)) THEN 'N' ELSE l.file_processed_flag END AS file_processed_flag, l.file_processed_date, l.bv_processed_flag, l.bv_refresh_start_date, l.bv_refresh_end_date FROM file_load_log l
UNION ALL
SELECT CAST(NULL AS BIGINT) AS seq_no, TIMESTAMP '2024-03-15 17:00:00' AS load_date, 'today_job' AS record_source,
       'EOD' AS system_id, 'DP001' AS data_package_id, CAST(NULL AS VARCHAR) AS file_id,
       CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS VARCHAR) AS file_path, CAST(NULL AS BIGINT) AS file_size,
       CAST(NULL AS VARCHAR) AS file_hk, CAST(NULL AS VARCHAR) AS file_hk_prev, 'N' AS file_modified_flag,
       CAST(extraction_date AS TIMESTAMP) AS file_creation_date, CAST(extraction_date AS TIMESTAMP) AS file_modification_date,
       strftime(extraction_date, '%Y%m%d') || '-00:00:00' || se AS file_extraction_id, CAST(extraction_date AS TIMESTAMP) AS file_extraction_date,
       CAST(NULL AS VARCHAR) AS file_copied_flag, CAST(NULL AS TIMESTAMP) AS file_copy_date,
       CAST(NULL AS VARCHAR) AS file_read_flag, TIMESTAMP '2024-03-15 17:00:00' AS file_read_date, 'N' AS file_processed_flag,
       CAST(NULL AS TIMESTAMP) AS file_processed_date, CAST(NULL AS VARCHAR) AS bv_processed_flag,
       CAST(NULL AS TIMESTAMP) AS bv_refresh_start_date, CAST(NULL AS TIMESTAMP) AS bv_refresh_end_date
FROM (SELECT * FROM (SELECT se, DATE '2024-03-15' AS extraction_date FROM markets WHERE active_flag = 'Y' AND isodow(DATE '2024-03-15') < 6 AND DATE '2024-03-15' NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)) t WHERE strftime(extraction_date, '%Y%m%d') || '-00:00:00' || se NOT IN (SELECT file_extraction_id FROM file_load_log WHERE data_package_id = 'DP001')) src) u WHERE data_package_id = 'DP001' AND file_extraction_id IN (SELECT strftime(DATE '2024-03-15', '%Y%m%d') || '-00:00:00' || se AS id FROM (SELECT se, DATE '2024-03-15' AS extraction_date FROM markets WHERE active_flag = 'Y' AND isodow(DATE '2024-03-15') < 6 AND DATE '2024-03-15' NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)) t)
