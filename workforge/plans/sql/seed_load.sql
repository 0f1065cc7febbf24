SELECT department, CAST(target_avg_salary AS BIGINT) AS target_avg_salary,
       CAST(target_headcount AS BIGINT) AS target_headcount
FROM department_targets
