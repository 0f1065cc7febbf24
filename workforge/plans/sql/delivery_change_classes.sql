p AS (SELECT rp.delivery_id, s.* EXCLUDE (delivery_id) FROM stg s JOIN run_pairs rp ON s.delivery_id = rp.prev_id),
d AS (SELECT s.* FROM stg s WHERE s.delivery_id IN (SELECT delivery_id FROM run_pairs)),
cls AS (
    SELECT coalesce(p.delivery_id, d.delivery_id) AS delivery_id,
        CASE WHEN p.employee_id IS NULL THEN 'new'
             WHEN d.employee_id IS NULL THEN 'gone'
             WHEN p.email IS NOT DISTINCT FROM d.email AND p.hire_date IS NOT DISTINCT FROM d.hire_date
              AND p.updated_at IS NOT DISTINCT FROM d.updated_at AND p.is_active IS NOT DISTINCT FROM d.is_active
              AND p.department IS NOT DISTINCT FROM d.department AND p.salary IS NOT DISTINCT FROM d.salary
             THEN 'same' ELSE 'changed' END AS change_class
    FROM p FULL OUTER JOIN d ON p.delivery_id = d.delivery_id AND p.employee_id = d.employee_id
)
SELECT delivery_id, change_class, CAST(count(*) AS BIGINT) AS keys FROM cls GROUP BY ALL
