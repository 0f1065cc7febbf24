SELECT f.delivery_id, CAST(count(*) AS BIGINT) AS files,
       CAST(coalesce(sum((SELECT count(*) FROM extract_lines l WHERE l.file_id = f.file_id)), 0) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE f.delivered_at > d.run_ts) AS BIGINT) AS late_files,
       max(f.delivered_at) AS last_delivered_at
FROM extract_files f LEFT JOIN deliveries d USING (delivery_id)
GROUP BY f.delivery_id
