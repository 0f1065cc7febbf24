SELECT delivery_id, employee_id, department, salary, target_avg_salary, salary_vs_target FROM enriched
