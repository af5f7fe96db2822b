-- read_id_stream: reference result in DuckDB SQL over the tables as views.
SELECT DISTINCT part_id, seq, ts, key, value FROM allow_id_feed
