src AS (
    SELECT d.delivery_id, d.run_ts,
           (SELECT l.delivery_id FROM loaded l WHERE l.run_ts <= d.run_ts ORDER BY l.run_ts DESC, l.delivery_id DESC LIMIT 1) AS source_id
    FROM deliveries d
),
v AS (SELECT s.delivery_id, s.run_ts, (SELECT max(_ingested_at) FROM raw r WHERE r.delivery_id = s.source_id) AS max_ingested_at FROM src s)
SELECT delivery_id, max_ingested_at,
       CAST(floor(epoch_us(run_ts - max_ingested_at) / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN max_ingested_at IS NULL OR run_ts - max_ingested_at > INTERVAL 24 HOUR THEN 'error'
            WHEN run_ts - max_ingested_at > INTERVAL 12 HOUR THEN 'warn' ELSE 'pass' END AS status
FROM v
