SELECT c.delivery_id,
       CAST((SELECT count(*) FROM raw r WHERE r.delivery_id = c.delivery_id) AS BIGINT) AS rows_loaded,
       CAST(sum(c.row_count) - (SELECT count(*) FROM raw r WHERE r.delivery_id = c.delivery_id) AS BIGINT) AS rows_deduplicated,
       list_sort(list_distinct(list(c.region))) AS regions
FROM contract_status c WHERE c.delivery_id IN (SELECT delivery_id FROM loaded)
GROUP BY c.delivery_id
