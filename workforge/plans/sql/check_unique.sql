f AS (SELECT l.delivery_id, (SELECT count(*) FROM (SELECT employee_id FROM fact x WHERE x.delivery_id = l.delivery_id
                                                    GROUP BY employee_id HAVING count(*) > 1)) AS v FROM loaded l),
dm AS (SELECT l.delivery_id, (SELECT count(*) FROM (SELECT department FROM dim x WHERE x.delivery_id = l.delivery_id
                                                     GROUP BY department HAVING count(*) > 1)) AS v FROM loaded l),
cr AS (SELECT CAST(NULL AS BIGINT) AS delivery_id, (SELECT count(*) FROM (SELECT run_id FROM check_runs GROUP BY run_id HAVING count(*) > 1)) AS v)
SELECT 'fct_employees_active' AS table_name, 'employee_id' AS column_name, delivery_id, CAST(v AS BIGINT) AS failing_rows, v = 0 AS passed FROM f
UNION ALL SELECT 'dim_departments', 'department', delivery_id, CAST(v AS BIGINT), v = 0 FROM dm
UNION ALL SELECT 'check_runs', 'run_id', delivery_id, CAST(v AS BIGINT), v = 0 FROM cr
