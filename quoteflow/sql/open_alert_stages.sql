-- open_alert_stages: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT seq_no, db_extraction_id,
       CASE WHEN regexp_full_match(substr(db_extraction_id, 1, 8), '[0-9]{8}') THEN CAST(try_strptime(substr(db_extraction_id, 1, 8), '%Y%m%d') AS DATE) END AS stage_date,
       load_date
FROM db_load_log WHERE data_package_id = 'DP003' AND coalesce(db_processed_flag, '') <> 'Y'
