-- weekdays_only: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT seq_no, file_extraction_id, file_extraction_date FROM file_load_log WHERE isodow(file_extraction_date) < 6
