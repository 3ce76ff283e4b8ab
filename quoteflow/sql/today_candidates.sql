-- today_candidates: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT se, DATE '2024-03-15' AS extraction_date FROM markets WHERE active_flag = 'Y' AND isodow(DATE '2024-03-15') < 6 AND DATE '2024-03-15' NOT IN (SELECT CAST(se_bank_holiday AS DATE) FROM bank_holidays)
