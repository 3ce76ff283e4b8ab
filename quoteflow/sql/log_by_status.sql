-- log_by_status: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT * FROM file_load_log WHERE data_package_id = 'DP001' AND file_processed_flag = 'N'
