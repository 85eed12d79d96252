-- late_reading_corrections: reference result in DuckDB SQL over the input tables.
WITH usable AS (
    SELECT DISTINCT ON (seq)
           rack_id, ts AS ts, seq, lower(trim(kind)) AS kind,
           CASE WHEN lower(trim(kind)) = 'temperature' THEN temperature END AS temperature,
           CASE WHEN lower(trim(kind)) = 'power' THEN voltage END AS voltage,
           ingest_ts, ts AS event_ts
    FROM rack_readings
    WHERE rack_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('temperature', 'power')
),
readings AS (
    SELECT 'full' AS result, * FROM usable
    UNION ALL
    SELECT 'live', * FROM usable WHERE epoch_us(ingest_ts) - epoch_us(ts) <= 300000000
),
flagged AS (
    SELECT *, coalesce(kind = 'temperature' AND NOT isnan(temperature) AND temperature >= 100, false) AS hot FROM readings
), adjacent AS (
    SELECT *, lag(hot) OVER w AS p_hot, lag(temperature) OVER w AS p_temperature, lag(ts) OVER w AS p_ts
    FROM flagged WINDOW w AS (PARTITION BY result, rack_id ORDER BY ts, seq)
), warnings AS (
    SELECT *, (p_temperature + temperature) / 2 AS avg_temperature
    FROM adjacent WHERE p_hot AND hot AND epoch_us(ts) - epoch_us(p_ts) < 10000000
), flags AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) < 20000000
                       AND lag(avg_temperature) OVER w < avg_temperature, false) AS is_alert
    FROM warnings WINDOW w AS (PARTITION BY result, rack_id ORDER BY ts, seq)
)
SELECT coalesce(f.rack_id, l.rack_id) AS rack_id, coalesce(f.ts, l.ts) AS ts, coalesce(f.seq, l.seq) AS seq,
       CASE WHEN l.seq IS NULL THEN 'add' WHEN f.seq IS NULL THEN 'withdraw' ELSE 'update' END AS change,
       l.avg_temperature AS live_avg_temperature, l.is_alert AS live_is_alert, f.avg_temperature, f.is_alert
FROM (SELECT * FROM flags WHERE result = 'full') f
FULL JOIN (SELECT * FROM flags WHERE result = 'live') l ON f.seq = l.seq
WHERE f.seq IS NULL OR l.seq IS NULL OR f.avg_temperature <> l.avg_temperature OR f.is_alert <> l.is_alert
