-- warning_feed_alerts: reference result in DuckDB SQL over the input tables.
WITH feed AS (
    SELECT DISTINCT ON (seq) rack_id, ts, seq, avg_temperature, ingest_ts FROM warning_feed
),
prior AS (
    SELECT *, lag(ts) OVER w AS v_ts, lag(seq) OVER w AS v_seq, lag(avg_temperature) OVER w AS v_avg,
           coalesce(lag(ts) OVER w IS NOT NULL AND epoch_us(ts) - epoch_us(lag(ts) OVER w) < 20000000, false) AS paired
    FROM feed WINDOW w AS (PARTITION BY rack_id ORDER BY ts, seq)
), flags AS (
    SELECT rack_id, ts, seq, avg_temperature,
           CASE WHEN paired THEN v_ts END AS prev_ts,
           CASE WHEN paired THEN v_seq END AS prev_seq,
           CASE WHEN paired THEN v_avg END AS prev_avg_temperature,
           coalesce(paired AND NOT isnan(v_avg) AND NOT isnan(avg_temperature) AND v_avg < avg_temperature, false) AS is_alert
    FROM prior
)
SELECT rack_id, ts, seq FROM flags WHERE is_alert
