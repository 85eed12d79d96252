-- message_feed_health: reference result in DuckDB SQL over the input tables.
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
    FROM gateway_messages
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
), numbered AS (
    SELECT msg_offset, any_value(partition_id) AS partition_id, any_value(received_at) AS received_at, count(*) AS copies,
           bool_or(reason IS NOT NULL) AS is_invalid,
           any_value(CASE WHEN reason IS NULL THEN epoch_us(received_at) - epoch_us(try_cast(ts_text AS TIMESTAMPTZ)) END) AS delay
    FROM assessed GROUP BY msg_offset
), lagged AS (
    SELECT *, epoch_us(max(received_at) OVER (ORDER BY msg_offset)) - epoch_us(received_at) AS read_lag FROM numbered
)
SELECT partition_id, time_bucket(INTERVAL 1 HOUR, received_at) AS hour,
       count(*) AS messages, CAST(sum(copies - 1) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE is_invalid) AS invalid,
       count(*) FILTER (WHERE delay > 300000000) AS late,
       count(*) FILTER (WHERE delay < 0) AS ahead,
       max(read_lag) / 1000000 AS max_read_lag_s
FROM lagged
GROUP BY ALL
