-- exclude_logged: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT * FROM (SELECT e.se, d.extraction_date, strftime(d.extraction_date, '%Y%m%d') || '-00:00:00' || e.se AS file_extraction_id FROM (SELECT se FROM markets WHERE active_flag = 'Y') e, (SELECT * FROM (SELECT CAST(lvl AS INTEGER) AS lvl, CAST(DATE '2024-03-15' - CAST(lvl AS INTEGER) AS DATE) AS extraction_date FROM range(1, 181) t(lvl)) s WHERE isodow(extraction_date) < 6 AND extraction_date NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)) d) c WHERE NOT EXISTS (SELECT 1 FROM file_load_log l WHERE l.data_package_id = 'DP001' AND l.file_extraction_id = c.file_extraction_id AND l.file_extraction_date = CAST(c.extraction_date AS TIMESTAMP))
