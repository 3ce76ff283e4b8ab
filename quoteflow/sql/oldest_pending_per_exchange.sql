-- oldest_pending_per_exchange: its result for the example run, stated in DuckDB SQL over the input tables.
WITH r AS (
  SELECT substr(file_extraction_id, 18) AS se, file_extraction_id, strftime(file_extraction_date, '%Y%m%d') AS d
  FROM (SELECT * FROM file_load_log WHERE data_package_id = 'DP001' AND file_processed_flag = 'N') p WHERE substr(file_extraction_id, 18) IN (SELECT se FROM markets WHERE active_flag = 'Y')),
m AS (SELECT se, min(file_extraction_id) AS file_extraction_id FROM r GROUP BY se)
SELECT m.se, m.file_extraction_id,
       (SELECT min(d) FROM r WHERE r.se = m.se AND r.file_extraction_id = m.file_extraction_id) AS quote_date
FROM m
