-- dedupe_pulls: its result for the example run, stated in DuckDB SQL over the input tables.
SELECT DISTINCT * FROM quote_pulls
