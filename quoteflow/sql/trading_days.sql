-- trading_days: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT * FROM (SELECT CAST(lvl AS INTEGER) AS lvl, CAST(DATE '2024-03-15' - CAST(lvl AS INTEGER) AS DATE) AS extraction_date FROM range(1, 181) t(lvl)) s WHERE isodow(extraction_date) < 6 AND extraction_date NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)
