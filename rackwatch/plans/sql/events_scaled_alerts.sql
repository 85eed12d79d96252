-- events_scaled_alerts: reference result in DuckDB SQL over the input tables.
WITH ev AS (
    SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), readings AS (
    SELECT user_id AS rack_id, ts, event_id AS seq,
           CASE WHEN event_type IN ('click', 'view', 'error') THEN 'temperature' ELSE 'power' END AS kind,
           CASE WHEN event_type IN ('click', 'view', 'error') THEN value END AS temperature,
           CASE WHEN event_type IN ('click', 'view', 'error') THEN NULL ELSE value END AS voltage,
           value
    FROM ev
),
flagged AS (
    SELECT *, coalesce(kind = 'temperature' AND NOT isnan(temperature) AND temperature >= 30, false) AS hot FROM readings
), adjacent AS (
    SELECT *, lag(hot) OVER w AS p_hot, lag(temperature) OVER w AS p_temperature, lag(ts) OVER w AS p_ts
    FROM flagged WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq, kind, value NULLS FIRST)
), warnings AS (
    SELECT rack_id, ts, seq, (p_temperature + temperature) / 2 AS avg_temperature
    FROM adjacent
    WHERE p_hot AND hot AND epoch_us(ts) - epoch_us(p_ts) < 43200000000
), prior AS (
    SELECT *, lag(ts) OVER w AS v_ts, lag(seq) OVER w AS v_seq, lag(avg_temperature) OVER w AS v_avg,
           coalesce(lag(ts) OVER w IS NOT NULL AND epoch_us(ts) - epoch_us(lag(ts) OVER w) < 86400000000, false) AS paired
    FROM warnings WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), flags AS (
    SELECT rack_id, ts, seq, avg_temperature,
           CASE WHEN paired THEN v_ts END AS prev_ts,
           CASE WHEN paired THEN v_seq END AS prev_seq,
           CASE WHEN paired THEN v_avg END AS prev_avg_temperature,
           coalesce(paired AND NOT isnan(v_avg) AND NOT isnan(avg_temperature) AND v_avg < avg_temperature, false) AS is_alert
    FROM prior
)
SELECT rack_id, ts, seq FROM flags WHERE is_alert
