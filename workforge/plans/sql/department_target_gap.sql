g AS (
    SELECT delivery_id, department, target_avg_salary, target_headcount,
           CAST(count(DISTINCT employee_id) AS BIGINT) AS headcount, CAST(round(avg(salary), 6) AS DOUBLE) AS avg_salary
    FROM fact GROUP BY delivery_id, department, target_avg_salary, target_headcount
)
SELECT *, headcount - target_headcount AS headcount_gap, avg_salary - target_avg_salary AS salary_gap FROM g
