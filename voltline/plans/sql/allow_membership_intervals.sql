-- allow_membership_intervals: reference result in DuckDB SQL over the tables as views.
WITH changes AS (
    SELECT DISTINCT part_id, seq, ts, key, value IS NOT NULL AS live FROM allow_changelog WHERE key IS NOT NULL
), prev AS (
    SELECT *, coalesce(lag(live) OVER (PARTITION BY key ORDER BY ts, part_id, seq), false) AS was_live FROM changes
), flips AS (
    SELECT key, ts, live, lead(ts) OVER (PARTITION BY key ORDER BY ts, part_id, seq) AS next_ts
    FROM prev WHERE live <> was_live
)
SELECT key, ts AS valid_from, next_ts AS valid_to FROM flips
WHERE live AND (next_ts IS NULL OR next_ts > ts)
