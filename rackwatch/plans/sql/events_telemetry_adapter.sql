-- events_telemetry_adapter: reference result in DuckDB SQL over the input tables.
WITH ev AS (
    SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), readings AS (
    SELECT user_id AS rack_id, ts, event_id AS seq,
           CASE WHEN event_type IN ('click', 'view', 'error') THEN 'temperature' ELSE 'power' END AS kind,
           CASE WHEN event_type IN ('click', 'view', 'error') THEN value END AS temperature,
           CASE WHEN event_type IN ('click', 'view', 'error') THEN NULL ELSE value END AS voltage,
           value
    FROM ev
)
SELECT rack_id, ts, seq, kind, temperature, voltage FROM readings
