-- ingestion_time_monitoring: reference result in DuckDB SQL over the input tables.
WITH usable AS (
    SELECT DISTINCT ON (seq)
           rack_id, ingest_ts AS ts, seq, lower(trim(kind)) AS kind,
           CASE WHEN lower(trim(kind)) = 'temperature' THEN temperature END AS temperature,
           CASE WHEN lower(trim(kind)) = 'power' THEN voltage END AS voltage,
           ingest_ts, ts AS event_ts
    FROM rack_readings
    WHERE rack_id IS NOT NULL AND lower(trim(kind)) IN ('temperature', 'power')
),
flagged AS (
    SELECT *, coalesce(kind = 'temperature' AND NOT isnan(temperature) AND temperature >= 100, false) AS hot FROM usable
), adjacent AS (
    SELECT *, lag(hot) OVER w AS p_hot, lag(temperature) OVER w AS p_temperature, lag(ts) OVER w AS p_ts
    FROM flagged WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), warnings AS (
    SELECT rack_id, ts, seq, (p_temperature + temperature) / 2 AS avg_temperature
    FROM adjacent
    WHERE p_hot AND hot AND epoch_us(ts) - epoch_us(p_ts) < 10000000
), prior AS (
    SELECT *, lag(ts) OVER w AS v_ts, lag(seq) OVER w AS v_seq, lag(avg_temperature) OVER w AS v_avg,
           coalesce(lag(ts) OVER w IS NOT NULL AND epoch_us(ts) - epoch_us(lag(ts) OVER w) < 20000000, false) AS paired
    FROM warnings WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), flags AS (
    SELECT rack_id, ts, seq, avg_temperature,
           CASE WHEN paired THEN v_ts END AS prev_ts,
           CASE WHEN paired THEN v_seq END AS prev_seq,
           CASE WHEN paired THEN v_avg END AS prev_avg_temperature,
           coalesce(paired AND NOT isnan(v_avg) AND NOT isnan(avg_temperature) AND v_avg < avg_temperature, false) AS is_alert
    FROM prior
)
SELECT rack_id, ts, seq, avg_temperature, is_alert FROM flags
