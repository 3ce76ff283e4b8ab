-- date_spine: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT CAST(lvl AS INTEGER) AS lvl, CAST(DATE '2024-03-15' - CAST(lvl AS INTEGER) AS DATE) AS extraction_date FROM range(1, 181) t(lvl)
WHERE EXISTS (SELECT se FROM markets WHERE active_flag = 'Y')
