SELECT delivery_id, department, salary_vs_target, CAST(count(DISTINCT employee_id) AS BIGINT) AS employees
FROM fact GROUP BY delivery_id, department, salary_vs_target
