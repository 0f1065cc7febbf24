SELECT d.delivery_id, d.department, CAST(count(*) AS BIGINT) AS leavers
FROM stg d JOIN run_pairs rp ON d.delivery_id = rp.delivery_id
JOIN stg p ON p.delivery_id = rp.prev_id AND p.employee_id = d.employee_id
WHERE p.is_active = true AND d.is_active = false
GROUP BY d.delivery_id, d.department
