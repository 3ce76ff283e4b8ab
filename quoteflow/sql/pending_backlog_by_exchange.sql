-- pending_backlog_by_exchange: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT m.se, count(DISTINCT r.file_extraction_id) AS pending_units,
       min(CAST(r.file_extraction_date AS DATE)) AS oldest_date,
       count(DISTINCT CASE WHEN r.file_extraction_date < CAST(DATE '2024-03-15' - INTERVAL 180 DAY AS TIMESTAMP) THEN r.file_extraction_id END) AS stale_units
FROM markets m LEFT JOIN (SELECT * FROM file_load_log WHERE data_package_id = 'DP001' AND file_processed_flag = 'N') r ON substr(r.file_extraction_id, 18) = m.se
WHERE m.active_flag = 'Y' GROUP BY m.se
