prev_run AS (SELECT prev_id FROM run_pairs WHERE delivery_id = (SELECT delivery_id FROM last_loaded)),
tgt AS (SELECT * FROM fact WHERE delivery_id = (SELECT prev_id FROM prev_run)),
model AS (SELECT f.employee_sk, f.employee_id, f.email, f.hire_date, f.updated_at, f.department, f.salary,
                 r.cost_center, f.salary_vs_target, f.target_avg_salary, f.years_of_service, f.loaded_at
          FROM fact f LEFT JOIN raw r USING (delivery_id, employee_id)
          WHERE f.delivery_id = (SELECT delivery_id FROM last_loaded)),
dl AS (SELECT * FROM model WHERE updated_at > coalesce((SELECT max(updated_at) FROM tgt), TIMESTAMP '1900-01-01 00:00:00'))
SELECT employee_sk, employee_id, email, hire_date, updated_at, department, salary, CAST(NULL AS VARCHAR) AS cost_center,
       salary_vs_target, target_avg_salary, years_of_service, loaded_at
FROM tgt WHERE employee_id NOT IN (SELECT employee_id FROM dl)
UNION ALL SELECT * FROM dl
