-- allow_table_all_sources: reference result in DuckDB SQL over the tables as views.
WITH records AS (
    SELECT DISTINCT part_id, seq, ts, value AS key, value, 0 AS writer FROM allow_id_feed WHERE value IS NOT NULL
    UNION ALL
    SELECT DISTINCT part_id, seq, ts, key, value, 1 AS writer FROM allow_changelog WHERE key IS NOT NULL
), ranked AS (
    SELECT key, value, row_number() OVER (
        PARTITION BY key ORDER BY ts DESC, (value IS NULL) DESC, writer DESC, part_id DESC, seq DESC) AS rn
    FROM records
)
SELECT key, value FROM ranked WHERE rn = 1 AND value IS NOT NULL
