-- allow_table_from_files: reference result in DuckDB SQL over the tables as views.
WITH feed AS (
    SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value FROM allow_file_lines
)
SELECT DISTINCT value AS key, value FROM feed
