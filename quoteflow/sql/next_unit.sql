-- next_unit: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT * FROM (SELECT min(strftime(file_extraction_date, '%Y%m%d')) AS file_extraction_date, min(file_extraction_id) AS file_extraction_id FROM (SELECT * FROM file_load_log WHERE data_package_id = 'DP001' AND file_processed_flag = 'N') p) o WHERE file_extraction_date IS NOT NULL
