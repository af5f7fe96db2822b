-- load_allow_list: reference result in DuckDB SQL over the tables as views.
SELECT file_name, line_no, CAST(NULL AS VARCHAR) AS key,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
FROM (SELECT DISTINCT file_name, line_no, line FROM allow_file_lines)
