-- alert_triage_report: reference result in DuckDB SQL over the input tables.
WITH usable AS (
    SELECT DISTINCT ON (seq)
           rack_id, ts AS ts, seq, lower(trim(kind)) AS kind,
           CASE WHEN lower(trim(kind)) = 'temperature' THEN temperature END AS temperature,
           CASE WHEN lower(trim(kind)) = 'power' THEN voltage END AS voltage,
           ingest_ts, ts AS event_ts
    FROM rack_readings
    WHERE rack_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('temperature', 'power')
),
registered AS (
    SELECT * FROM usable WHERE rack_id IN (SELECT rack_id FROM racks)
),
flagged AS (
    SELECT *, coalesce(kind = 'temperature' AND NOT isnan(temperature) AND temperature >= 100, false) AS hot FROM registered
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
), alerts AS (
    SELECT f.rack_id, f.ts, f.seq, f.avg_temperature, r.site, r.hall, r.label
    FROM flags f JOIN racks r USING (rack_id) WHERE f.is_alert
), power AS (
    SELECT rack_id, ts, seq, voltage FROM registered WHERE kind = 'power' AND voltage IS NOT NULL AND NOT isnan(voltage)
), latest AS (
    SELECT a.seq AS alert_seq, arg_max(struct_pack(voltage := p.voltage, ts := p.ts), (p.ts, p.seq)) AS last
    FROM alerts a JOIN power p ON p.rack_id = a.rack_id AND (p.ts, p.seq) < (a.ts, a.seq)
    GROUP BY a.seq
), nearby AS (
    SELECT a.seq AS alert_seq, count(DISTINCT o.rack_id) AS site_racks,
           count(DISTINCT o.rack_id) FILTER (WHERE o.hall = a.hall) AS hall_racks
    FROM alerts a JOIN alerts o
      ON o.site = a.site AND o.rack_id <> a.rack_id AND o.ts <= a.ts AND epoch_us(a.ts) - epoch_us(o.ts) < 300000000
    GROUP BY a.seq
)
SELECT a.rack_id, a.ts, a.seq, a.avg_temperature, a.site, a.hall, a.label,
       l.last.voltage AS voltage, l.last.ts AS voltage_ts,
       coalesce(n.site_racks, 0) AS site_racks,
       CASE WHEN a.hall IS NOT NULL THEN coalesce(n.hall_racks, 0) END AS hall_racks
FROM alerts a LEFT JOIN latest l ON l.alert_seq = a.seq LEFT JOIN nearby n ON n.alert_seq = a.seq
