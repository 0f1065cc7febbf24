at_run AS (
    SELECT d.delivery_id, h.* FROM deliveries d JOIN history h
      ON h.valid_from <= timezone('UTC', d.run_ts) AND (h.valid_to IS NULL OR timezone('UTC', d.run_ts) < h.valid_to)
    QUALIFY row_number() OVER (PARTITION BY d.delivery_id, h.employee_id ORDER BY h.valid_from DESC, h.valid_to DESC NULLS FIRST) = 1
)
SELECT delivery_id, department, CAST(count(DISTINCT employee_id) AS BIGINT) AS active
FROM at_run WHERE is_active GROUP BY delivery_id, department
