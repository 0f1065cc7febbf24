v AS (
    SELECT 'stg_employees' AS table_name, 'salary' AS column_name, l.delivery_id,
           (SELECT count(*) FROM stg x WHERE x.delivery_id = l.delivery_id AND x.salary < 0) AS n FROM loaded l
    UNION ALL SELECT 'fct_employees_active', 'salary', l.delivery_id,
           (SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id AND x.salary < 0) FROM loaded l
    UNION ALL SELECT 'fct_employees_active', 'years_of_service', l.delivery_id,
           (SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id AND x.years_of_service < 0) FROM loaded l
    UNION ALL SELECT 'headcount_monthly', 'headcount', l.delivery_id,
           (SELECT count(*) FROM headcount x WHERE x.delivery_id = l.delivery_id AND x.headcount < 0) FROM loaded l
    UNION ALL SELECT 'department_targets', 'target_avg_salary', NULL,
           (SELECT count(*) FROM department_targets WHERE target_avg_salary < 0)
    UNION ALL SELECT 'department_targets', 'target_headcount', NULL,
           (SELECT count(*) FROM department_targets WHERE target_headcount < 0)
)
SELECT table_name, column_name, CAST(delivery_id AS BIGINT) AS delivery_id, CAST(n AS BIGINT) AS failing_rows, n = 0 AS passed FROM v
