-- reading_quarantine: reference result in DuckDB SQL over the input tables.
SELECT DISTINCT ON (seq) seq, rack_id, ts, kind,
       CASE
         WHEN rack_id IS NULL THEN 'no_rack'
         WHEN ts IS NULL THEN 'no_time'
         WHEN kind IS NULL OR lower(trim(kind)) NOT IN ('temperature', 'power') THEN 'bad_kind'
         ELSE 'unknown_rack'
       END AS reason
FROM rack_readings
WHERE rack_id IS NULL OR ts IS NULL OR kind IS NULL OR lower(trim(kind)) NOT IN ('temperature', 'power')
   OR rack_id NOT IN (SELECT rack_id FROM racks)
