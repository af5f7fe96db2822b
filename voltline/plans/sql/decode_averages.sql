-- decode_averages: reference result in DuckDB SQL over the tables as views.
WITH records AS (
    SELECT DISTINCT part_id, seq, ts, key, value FROM average_topic
), parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM records
), typed AS (
    SELECT *, json_type(j) AS root_type, json_type(j, '$.average') AS a_type,
           json_type(j, '$.start') AS s_type, json_type(j, '$.end') AS e_type
    FROM parsed
), decoded AS (
    SELECT part_id, seq, ts, key, CAST(j ->> '$.average' AS DOUBLE) AS average,
           CAST(CAST(j ->> '$.start' AS DOUBLE) AS BIGINT) AS window_start_ms, CAST(CAST(j ->> '$.end' AS DOUBLE) AS BIGINT) AS window_end_ms
    FROM typed
    WHERE root_type = 'OBJECT' AND (a_type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') OR a_type = 'VARCHAR' AND j ->> '$.average' IN ('NaN', 'Infinity', '-Infinity'))
      AND (s_type IN ('UBIGINT', 'BIGINT') OR s_type = 'DOUBLE' AND CAST(j ->> '$.start' AS DOUBLE) = floor(CAST(j ->> '$.start' AS DOUBLE))) AND (e_type IN ('UBIGINT', 'BIGINT') OR e_type = 'DOUBLE' AND CAST(j ->> '$.end' AS DOUBLE) = floor(CAST(j ->> '$.end' AS DOUBLE)))
)
SELECT * FROM decoded
