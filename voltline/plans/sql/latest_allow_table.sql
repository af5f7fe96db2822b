-- latest_allow_table: reference result in DuckDB SQL over the tables as views.
WITH ranked AS (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC, ts DESC, part_id DESC) AS rn
    FROM allow_changelog WHERE key IS NOT NULL
)
SELECT key, value FROM ranked WHERE rn = 1 AND value IS NOT NULL
