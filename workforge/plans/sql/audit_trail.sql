suite AS (
    SELECT l.delivery_id, 1 AS position, 'fct_active__employee_id_not_null' AS check_name, 'error' AS severity,
           (SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id AND x.employee_id IS NULL) AS n FROM loaded l
    UNION ALL SELECT l.delivery_id, 2, 'fct_active__employee_id_unique', 'error',
           (SELECT count(*) FROM (SELECT employee_id FROM fact x WHERE x.delivery_id = l.delivery_id GROUP BY employee_id HAVING count(*) > 1)) FROM loaded l
    UNION ALL SELECT l.delivery_id, 3, 'fct_active__salary_non_negative', 'error',
           (SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id AND x.salary < 0) FROM loaded l
    UNION ALL SELECT l.delivery_id, 4, 'fct_active__no_future_hire_dates', 'error',
           (SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id AND x.hire_date > CAST(timezone('UTC', l.run_ts) AS DATE)) FROM loaded l
    UNION ALL SELECT l.delivery_id, 5, 'fct_active__years_of_service_non_negative', 'error',
           (SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id AND x.years_of_service < 0) FROM loaded l
    UNION ALL SELECT l.delivery_id, 6, 'fct_active__department_referential_integrity', 'error',
           (SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id AND NOT EXISTS (
                SELECT 1 FROM dim d WHERE d.delivery_id = x.delivery_id AND d.department = x.department)) FROM loaded l
    UNION ALL SELECT l.delivery_id, 7, 'dim_departments__department_unique', 'error',
           (SELECT count(*) FROM (SELECT department FROM dim x WHERE x.delivery_id = l.delivery_id GROUP BY department HAVING count(*) > 1)) FROM loaded l
    UNION ALL SELECT l.delivery_id, 8, 'headcount__non_negative', 'error',
           (SELECT count(*) FROM headcount x WHERE x.delivery_id = l.delivery_id AND x.headcount < 0) FROM loaded l
    UNION ALL SELECT l.delivery_id, 9, 'fct_active__not_empty', 'warn',
           CASE WHEN EXISTS (SELECT 1 FROM fact x WHERE x.delivery_id = l.delivery_id) THEN 0 ELSE 1 END FROM loaded l
    UNION ALL SELECT l.delivery_id, 10, 'fct_active__freshness', 'warn',
           CASE WHEN (SELECT max(loaded_at) FROM fact x WHERE x.delivery_id = l.delivery_id) IS NULL
                  OR (SELECT max(loaded_at) FROM fact x WHERE x.delivery_id = l.delivery_id) < l.run_ts - INTERVAL 24 HOUR
                THEN 1 ELSE 0 END FROM loaded l
),
results AS (
    SELECT delivery_id, CAST(position AS INTEGER) AS position, check_name, severity, CAST(n AS BIGINT) AS failing_rows, n = 0 AS passed
    FROM suite
)
SELECT run_id, generated_at, total_checks, passed, blocking_failures, warnings FROM check_runs
UNION ALL
SELECT 'quality__' || r.delivery_id || '__' || strftime(timezone('UTC', l.run_ts), '%Y-%m-%dT%H:%M:%S') AS run_id,
       l.run_ts AS generated_at, CAST(count(*) AS BIGINT) AS total_checks,
       CAST(count(*) FILTER (WHERE r.passed) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT r.passed AND r.severity = 'error') AS BIGINT) AS blocking_failures,
       CAST(count(*) FILTER (WHERE NOT r.passed AND r.severity = 'warn') AS BIGINT) AS warnings
FROM results r JOIN loaded l USING (delivery_id)
GROUP BY r.delivery_id, l.run_ts
