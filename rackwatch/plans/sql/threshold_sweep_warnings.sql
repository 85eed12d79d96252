-- threshold_sweep_warnings: reference result in DuckDB SQL over the input tables.
WITH usable AS (
    SELECT DISTINCT ON (seq)
           rack_id, ts AS ts, seq, lower(trim(kind)) AS kind,
           CASE WHEN lower(trim(kind)) = 'temperature' THEN temperature END AS temperature,
           CASE WHEN lower(trim(kind)) = 'power' THEN voltage END AS voltage,
           ingest_ts, ts AS event_ts
    FROM rack_readings
    WHERE rack_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('temperature', 'power')
),
flagged_p1 AS (
    SELECT *, coalesce(kind = 'temperature' AND NOT isnan(temperature) AND temperature >= 100, false) AS hot FROM usable
), adjacent_p1 AS (
    SELECT *, lag(hot) OVER w AS p_hot, lag(temperature) OVER w AS p_temperature, lag(ts) OVER w AS p_ts
    FROM flagged_p1 WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), warnings_p1 AS (
    SELECT rack_id, ts, seq, (p_temperature + temperature) / 2 AS avg_temperature
    FROM adjacent_p1
    WHERE p_hot AND hot AND epoch_us(ts) - epoch_us(p_ts) < 10000000
), prior_p1 AS (
    SELECT *, lag(ts) OVER w AS v_ts, lag(seq) OVER w AS v_seq, lag(avg_temperature) OVER w AS v_avg,
           coalesce(lag(ts) OVER w IS NOT NULL AND epoch_us(ts) - epoch_us(lag(ts) OVER w) < 20000000, false) AS paired
    FROM warnings_p1 WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), flags_p1 AS (
    SELECT rack_id, ts, seq, avg_temperature,
           CASE WHEN paired THEN v_ts END AS prev_ts,
           CASE WHEN paired THEN v_seq END AS prev_seq,
           CASE WHEN paired THEN v_avg END AS prev_avg_temperature,
           coalesce(paired AND NOT isnan(v_avg) AND NOT isnan(avg_temperature) AND v_avg < avg_temperature, false) AS is_alert
    FROM prior_p1
),
flagged_p2 AS (
    SELECT *, coalesce(kind = 'temperature' AND NOT isnan(temperature) AND temperature >= 95, false) AS hot FROM usable
), adjacent_p2 AS (
    SELECT *, lag(hot) OVER w AS p_hot, lag(temperature) OVER w AS p_temperature, lag(ts) OVER w AS p_ts
    FROM flagged_p2 WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), warnings_p2 AS (
    SELECT rack_id, ts, seq, (p_temperature + temperature) / 2 AS avg_temperature
    FROM adjacent_p2
    WHERE p_hot AND hot AND epoch_us(ts) - epoch_us(p_ts) < 10000000
), prior_p2 AS (
    SELECT *, lag(ts) OVER w AS v_ts, lag(seq) OVER w AS v_seq, lag(avg_temperature) OVER w AS v_avg,
           coalesce(lag(ts) OVER w IS NOT NULL AND epoch_us(ts) - epoch_us(lag(ts) OVER w) < 20000000, false) AS paired
    FROM warnings_p2 WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), flags_p2 AS (
    SELECT rack_id, ts, seq, avg_temperature,
           CASE WHEN paired THEN v_ts END AS prev_ts,
           CASE WHEN paired THEN v_seq END AS prev_seq,
           CASE WHEN paired THEN v_avg END AS prev_avg_temperature,
           coalesce(paired AND NOT isnan(v_avg) AND NOT isnan(avg_temperature) AND v_avg < avg_temperature, false) AS is_alert
    FROM prior_p2
),
flagged_p3 AS (
    SELECT *, coalesce(kind = 'temperature' AND NOT isnan(temperature) AND temperature >= 100, false) AS hot FROM usable
), adjacent_p3 AS (
    SELECT *, lag(hot) OVER w AS p_hot, lag(temperature) OVER w AS p_temperature, lag(ts) OVER w AS p_ts
    FROM flagged_p3 WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), warnings_p3 AS (
    SELECT rack_id, ts, seq, (p_temperature + temperature) / 2 AS avg_temperature
    FROM adjacent_p3
    WHERE p_hot AND hot AND epoch_us(ts) - epoch_us(p_ts) < 5000000
), prior_p3 AS (
    SELECT *, lag(ts) OVER w AS v_ts, lag(seq) OVER w AS v_seq, lag(avg_temperature) OVER w AS v_avg,
           coalesce(lag(ts) OVER w IS NOT NULL AND epoch_us(ts) - epoch_us(lag(ts) OVER w) < 10000000, false) AS paired
    FROM warnings_p3 WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), flags_p3 AS (
    SELECT rack_id, ts, seq, avg_temperature,
           CASE WHEN paired THEN v_ts END AS prev_ts,
           CASE WHEN paired THEN v_seq END AS prev_seq,
           CASE WHEN paired THEN v_avg END AS prev_avg_temperature,
           coalesce(paired AND NOT isnan(v_avg) AND NOT isnan(avg_temperature) AND v_avg < avg_temperature, false) AS is_alert
    FROM prior_p3
),
flagged_p4 AS (
    SELECT *, coalesce(kind = 'temperature' AND NOT isnan(temperature) AND temperature >= 105, false) AS hot FROM usable
), adjacent_p4 AS (
    SELECT *, lag(hot) OVER w AS p_hot, lag(temperature) OVER w AS p_temperature, lag(ts) OVER w AS p_ts
    FROM flagged_p4 WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), warnings_p4 AS (
    SELECT rack_id, ts, seq, (p_temperature + temperature) / 2 AS avg_temperature
    FROM adjacent_p4
    WHERE p_hot AND hot AND epoch_us(ts) - epoch_us(p_ts) < 20000000
), prior_p4 AS (
    SELECT *, lag(ts) OVER w AS v_ts, lag(seq) OVER w AS v_seq, lag(avg_temperature) OVER w AS v_avg,
           coalesce(lag(ts) OVER w IS NOT NULL AND epoch_us(ts) - epoch_us(lag(ts) OVER w) < 40000000, false) AS paired
    FROM warnings_p4 WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), flags_p4 AS (
    SELECT rack_id, ts, seq, avg_temperature,
           CASE WHEN paired THEN v_ts END AS prev_ts,
           CASE WHEN paired THEN v_seq END AS prev_seq,
           CASE WHEN paired THEN v_avg END AS prev_avg_temperature,
           coalesce(paired AND NOT isnan(v_avg) AND NOT isnan(avg_temperature) AND v_avg < avg_temperature, false) AS is_alert
    FROM prior_p4
)
SELECT 'p1' AS profile, rack_id, ts, seq, avg_temperature, is_alert FROM flags_p1
UNION ALL
SELECT 'p2' AS profile, rack_id, ts, seq, avg_temperature, is_alert FROM flags_p2
UNION ALL
SELECT 'p3' AS profile, rack_id, ts, seq, avg_temperature, is_alert FROM flags_p3
UNION ALL
SELECT 'p4' AS profile, rack_id, ts, seq, avg_temperature, is_alert FROM flags_p4
