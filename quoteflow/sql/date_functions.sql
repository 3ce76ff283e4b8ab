-- date_functions: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT seq_no, strftime(file_extraction_date, '%Y%m%d') AS day_text,
       strftime(file_extraction_date, '%Y%m%d-%H:%M:%S') AS id_text,
       CAST(dayofweek(file_extraction_date) + 1 AS INTEGER) AS day_of_week,
       CAST(file_extraction_date AS DATE) AS extraction_day, substr(file_extraction_id, 18) AS id_exchange,
       CAST(file_extraction_date AS DATE) BETWEEN CAST(DATE '2024-03-15' - INTERVAL 180 DAY AS DATE) AND CAST(DATE '2024-03-15' - INTERVAL 1 DAY AS DATE) AS in_window
FROM file_load_log
