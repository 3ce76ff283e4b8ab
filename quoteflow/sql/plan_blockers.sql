-- plan_blockers: its result for the example run, stated in DuckDB SQL over the input tables.
WITH hn AS (SELECT count(*) FILTER (WHERE se_bank_holiday IS NULL) > 0 AS holiday_null FROM bank_holidays),
b AS (SELECT m.se, count(l.seq_no) AS blocking_rows FROM markets m
      LEFT JOIN file_load_log l ON l.data_package_id = 'DP001' AND l.file_processed_flag = 'Y'
        AND l.file_extraction_date IS NULL AND contains(lower(l.file_extraction_id), lower(m.se))
      WHERE m.active_flag = 'Y' GROUP BY m.se)
SELECT b.se, b.blocking_rows, hn.holiday_null FROM b, hn WHERE b.blocking_rows > 0 OR hn.holiday_null
