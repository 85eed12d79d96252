-- adjacent_pairs: reference result in DuckDB SQL over the input tables.
WITH usable AS (
    SELECT DISTINCT ON (seq)
           rack_id, ts AS ts, seq, lower(trim(kind)) AS kind,
           CASE WHEN lower(trim(kind)) = 'temperature' THEN temperature END AS temperature,
           CASE WHEN lower(trim(kind)) = 'power' THEN voltage END AS voltage,
           ingest_ts, ts AS event_ts
    FROM rack_readings
    WHERE rack_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('temperature', 'power')
),
adj AS (
    SELECT *, lag(ts) OVER w AS prev_ts, lag(seq) OVER w AS prev_seq, lag(kind) OVER w AS prev_kind,
           lag(temperature) OVER w AS prev_temperature,
           lag(ts, 2) OVER w AS prev2_ts, lag(seq, 2) OVER w AS prev2_seq, lag(kind, 2) OVER w AS prev2_kind,
           lag(temperature, 2) OVER w AS prev2_temperature
    FROM usable WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
)
SELECT rack_id, ts, seq, kind, prev_ts, prev_seq, prev_kind FROM adj WHERE prev_seq IS NOT NULL
