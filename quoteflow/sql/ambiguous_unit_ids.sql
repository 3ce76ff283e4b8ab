-- ambiguous_unit_ids: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT file_extraction_id, list_sort(list(se)) AS codes
FROM (SELECT DISTINCT l.file_extraction_id, m.se FROM file_load_log l JOIN markets m
      ON m.active_flag = 'Y' AND contains(lower(l.file_extraction_id), lower(m.se))
      WHERE l.data_package_id = 'DP001') x
GROUP BY file_extraction_id HAVING count(*) >= 2
