-- combined_feed_monitoring: reference result in DuckDB SQL over the input tables.
WITH checked AS (
    SELECT msg_offset, partition_id, received_at, body,
           CASE WHEN json_valid(body) THEN json_type(body) END AS top_type,
           CASE WHEN json_valid(body) THEN json_type(body, '$.rack') END AS rack_type,
           CASE WHEN json_valid(body) THEN json_type(body, '$.kind') END AS kind_type,
           CASE WHEN json_valid(body) THEN json_type(body, '$.ts') END AS ts_type,
           CASE WHEN json_valid(body) THEN json_type(body, '$.value') END AS value_type,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.rack') END AS rack_text,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.kind') END AS kind_text,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.ts') END AS ts_text,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.value') END AS value_text
    FROM telemetry_messages
), assessed AS (
    SELECT *,
           CASE
             WHEN body IS NULL OR NOT json_valid(body) OR top_type IS DISTINCT FROM 'OBJECT' THEN 'not_json'
             WHEN rack_type IS NULL OR rack_type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(rack_text AS BIGINT) IS NULL THEN 'bad_rack'
             WHEN kind_type IS DISTINCT FROM 'VARCHAR' OR lower(trim(kind_text)) NOT IN ('temperature', 'power') THEN 'bad_kind'
             WHEN ts_type IS DISTINCT FROM 'VARCHAR'
                  OR NOT regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})')
                  OR try_cast(ts_text AS TIMESTAMPTZ) IS NULL THEN 'bad_ts'
             WHEN value_type IS NOT NULL AND value_type NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_value'
           END AS reason
    FROM checked
), valid AS (
    SELECT DISTINCT ON (msg_offset)
           try_cast(rack_text AS BIGINT) AS rack_id,
           try_cast(ts_text AS TIMESTAMPTZ) AS ts,
           msg_offset AS seq,
           lower(trim(kind_text)) AS kind,
           CASE WHEN lower(trim(kind_text)) = 'temperature' THEN try_cast(value_text AS DOUBLE) END AS temperature,
           CASE WHEN lower(trim(kind_text)) = 'power' THEN try_cast(value_text AS DOUBLE) END AS voltage,
           received_at
    FROM assessed WHERE reason IS NULL
),
usable AS (
    SELECT DISTINCT ON (seq)
           rack_id, ts AS ts, seq, lower(trim(kind)) AS kind,
           CASE WHEN lower(trim(kind)) = 'temperature' THEN temperature END AS temperature,
           CASE WHEN lower(trim(kind)) = 'power' THEN voltage END AS voltage,
           ingest_ts, ts AS event_ts
    FROM rack_readings
    WHERE rack_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('temperature', 'power')
),
readings AS (
    SELECT rack_id, ts::TIMESTAMPTZ AS ts, ingest_ts::TIMESTAMPTZ AS arrival, 0 AS place, 'readings' AS feed, seq, kind, temperature FROM usable
    UNION ALL
    SELECT rack_id, ts, received_at::TIMESTAMPTZ, 1, 'messages', seq, kind, temperature FROM valid
),
flagged AS (
    SELECT *, coalesce(kind = 'temperature' AND NOT isnan(temperature) AND temperature >= 100, false) AS hot FROM readings
), adjacent AS (
    SELECT *, lag(hot) OVER w AS p_hot, lag(temperature) OVER w AS p_temperature, lag(ts) OVER w AS p_ts
    FROM flagged WINDOW w AS (PARTITION BY rack_id ORDER BY ts, arrival, place, seq)
), warnings AS (
    SELECT *, (p_temperature + temperature) / 2 AS avg_temperature
    FROM adjacent WHERE p_hot AND hot AND epoch_us(ts) - epoch_us(p_ts) < 10000000
), flags AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) < 20000000
                       AND lag(avg_temperature) OVER w < avg_temperature, false) AS is_alert
    FROM warnings WINDOW w AS (PARTITION BY rack_id ORDER BY ts, arrival, place, seq)
)
SELECT rack_id, ts, feed, seq, avg_temperature, is_alert FROM flags
