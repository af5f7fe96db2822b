-- submission_low_voltage_alerts: reference result in DuckDB SQL over the tables as views.
WITH published AS (
    SELECT submit_id, id AS key, submitted_at AS ts, id, temperature, voltage
    FROM sensor_submissions WHERE temperature IS NOT NULL AND voltage IS NOT NULL
)
SELECT submit_id, key, 'Low voltage detected for sensor ' || id AS value FROM published WHERE id IS NOT NULL AND voltage < 3.0
