-- hot_readings: reference result in DuckDB SQL over the input tables.
WITH usable AS (
    SELECT DISTINCT ON (seq)
           rack_id, ts AS ts, seq, lower(trim(kind)) AS kind,
           CASE WHEN lower(trim(kind)) = 'temperature' THEN temperature END AS temperature,
           CASE WHEN lower(trim(kind)) = 'power' THEN voltage END AS voltage,
           ingest_ts, ts AS event_ts
    FROM rack_readings
    WHERE rack_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('temperature', 'power')
)
SELECT rack_id, ts, seq, temperature FROM usable WHERE coalesce(kind = 'temperature' AND NOT isnan(temperature) AND temperature >= 100, false)
