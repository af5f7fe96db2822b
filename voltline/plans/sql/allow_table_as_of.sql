-- allow_table_as_of: reference result in DuckDB SQL over the tables as views.
WITH ranked AS (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY ts DESC, part_id DESC, seq DESC) AS rn
    FROM allow_changelog WHERE key IS NOT NULL AND ts <= TIMESTAMPTZ '2026-04-07 06:00:00+00'
)
SELECT key, value FROM ranked WHERE rn = 1 AND value IS NOT NULL
