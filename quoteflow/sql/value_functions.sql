-- value_functions: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT seq_no, strftime(file_extraction_date, '%Y%m%d') || 'STOCKALERT' AS stage_id,
       strftime(file_extraction_date, '%Y%m%d-%H:%M:%S') || substr(file_extraction_id, 18) AS canonical_id,
       (strftime(file_extraction_date, '%Y%m%d-%H:%M:%S') || substr(file_extraction_id, 18)) = file_extraction_id AS id_matches,
       contains(lower(file_extraction_id), 'nyse') AS has_nyse,
       coalesce(data_package_id = 'DP001' AND file_processed_flag = 'N', false) AS pending
FROM file_load_log
