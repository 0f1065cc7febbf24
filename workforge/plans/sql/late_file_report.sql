SELECT m.delivery_id, m.file_id, m.folder, m.file_name,
       CAST(floor(epoch_us(m.delivered_at - d.run_ts) / 1000000) AS BIGINT) AS delay_seconds,
       CAST((SELECT count(*) FROM deliveries x WHERE x.run_ts > d.run_ts AND x.run_ts <= m.delivered_at) AS BIGINT) AS later_runs
FROM manifest m JOIN deliveries d USING (delivery_id)
WHERE m.delivered_at > d.run_ts
