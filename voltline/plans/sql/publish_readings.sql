-- publish_readings: reference result in DuckDB SQL over the tables as views.
WITH published AS (
    SELECT submit_id, id AS key, submitted_at AS ts, id, temperature, voltage
    FROM sensor_submissions WHERE temperature IS NOT NULL AND voltage IS NOT NULL
)
SELECT submit_id, key, '{"id":' || coalesce(CAST(to_json(id) AS VARCHAR), 'null') || ',"temperature":' || CASE WHEN isnan(temperature) THEN '"NaN"' WHEN isinf(temperature) AND temperature > 0 THEN '"Infinity"' WHEN isinf(temperature) THEN '"-Infinity"' ELSE CAST(temperature AS VARCHAR) END
       || ',"voltage":' || CASE WHEN isnan(voltage) THEN '"NaN"' WHEN isinf(voltage) AND voltage > 0 THEN '"Infinity"' WHEN isinf(voltage) THEN '"-Infinity"' ELSE CAST(voltage AS VARCHAR) END || '}' AS value, ts FROM published
