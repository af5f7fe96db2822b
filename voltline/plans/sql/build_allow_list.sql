-- build_allow_list: reference result in DuckDB SQL over the tables as views.
SELECT DISTINCT value AS key, value FROM allow_id_feed WHERE value IS NOT NULL
