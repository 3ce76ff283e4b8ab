-- holiday_dates: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT CAST(se_bank_holiday AS DATE) AS holiday FROM bank_holidays
