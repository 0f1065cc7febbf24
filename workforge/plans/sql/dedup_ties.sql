top AS (
    SELECT * FROM raw_input
    QUALIFY rank() OVER (PARTITION BY delivery_id, employee_id ORDER BY updated_at DESC NULLS FIRST) = 1
)
SELECT delivery_id, employee_id, CAST(count(*) AS BIGINT) AS tied_rows,
       CAST(count(DISTINCT (email, hire_date, is_active, department, salary, cost_center, remarks, _source_file)) AS BIGINT) AS variants
FROM top GROUP BY delivery_id, employee_id
HAVING count(DISTINCT (email, hire_date, is_active, department, salary, cost_center, remarks, _source_file)) > 1
