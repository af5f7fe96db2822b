-- allowed_hopping_average: reference result in DuckDB SQL over the tables as views.
WITH records AS (
    SELECT DISTINCT part_id, seq, ts, key, value FROM sensor_topic
), parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM records
), fields AS (
    SELECT part_id, seq, ts, key, value,
           json_type(j) AS root_type,
           json_type(j, '$.id') AS id_type, j ->> '$.id' AS id,
           json_type(j, '$.temperature') AS t_type, j ->> '$.temperature' AS t_text,
           json_type(j, '$.voltage') AS v_type, j ->> '$.voltage' AS v_text
    FROM parsed
), numbers AS (
    SELECT *,
        CASE WHEN t_type IS NULL OR t_type = 'NULL' THEN 0.0
             WHEN t_type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(t_text AS DOUBLE)
             WHEN t_type = 'VARCHAR' AND regexp_full_match(t_text, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
                  THEN CAST(t_text AS DOUBLE) END AS temperature,
        CASE WHEN v_type IS NULL OR v_type = 'NULL' THEN 0.0
             WHEN v_type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(v_text AS DOUBLE)
             WHEN v_type = 'VARCHAR' AND regexp_full_match(v_text, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
                  THEN CAST(v_text AS DOUBLE) END AS voltage
    FROM fields
), decoded AS (
    SELECT part_id, seq, ts, key, value, id, temperature, voltage,
        CASE WHEN value IS NULL THEN 'null_value'
             WHEN root_type IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
             WHEN id_type IS NULL OR id_type IN ('NULL', 'OBJECT', 'ARRAY') THEN 'missing_id'
             WHEN temperature IS NULL OR voltage IS NULL THEN 'bad_number' END AS reason
    FROM numbers
), readings AS (
    SELECT part_id, seq, ts, key, id, temperature, voltage FROM decoded WHERE reason IS NULL
)
, allow AS (SELECT DISTINCT value AS key FROM allow_id_feed WHERE value IS NOT NULL)
, allowed AS (SELECT r.* FROM readings r SEMI JOIN allow a ON r.key = a.key)
, expanded AS (
    SELECT r.*, unnest(range(5)) AS back FROM allowed r
), assigned AS (
    SELECT * EXCLUDE (back), (floor(epoch_us(ts) / 60000000) - back) * 60000 AS window_start_ms
    FROM expanded
), windows AS (
    SELECT *, window_start_ms + 300000 AS window_end_ms FROM assigned WHERE window_start_ms >= 0
)
SELECT key, window_start_ms, window_end_ms, avg(temperature) AS average FROM windows GROUP BY ALL
