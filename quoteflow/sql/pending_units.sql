-- pending_units: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT CAST(row_number() OVER (ORDER BY file_extraction_id) AS INTEGER) AS position,
       strftime(file_extraction_date, '%Y%m%d') AS file_extraction_date, file_extraction_id
FROM (SELECT * FROM file_load_log WHERE data_package_id = 'DP001' AND file_processed_flag = 'N') p WHERE contains(lower(file_extraction_id), 'nyse')
