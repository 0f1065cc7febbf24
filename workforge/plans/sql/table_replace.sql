SELECT l.delivery_id, CAST((SELECT count(*) FROM raw r WHERE r.delivery_id = l.delivery_id) AS BIGINT) AS rows_written,
       CAST((SELECT count(*) FROM raw r WHERE r.delivery_id = (SELECT delivery_id FROM last_loaded)) AS BIGINT) AS rows_in_table_after_last
FROM loaded l
