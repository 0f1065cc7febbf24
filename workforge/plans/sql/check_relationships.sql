f AS (SELECT l.delivery_id, (SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id AND NOT EXISTS (
        SELECT 1 FROM dim d WHERE d.delivery_id = x.delivery_id AND d.department = x.department)) AS v FROM loaded l),
i AS (SELECT (SELECT delivery_id FROM last_loaded) AS delivery_id, (SELECT count(*) FROM fact_final x WHERE NOT EXISTS (
        SELECT 1 FROM dim d WHERE d.delivery_id = (SELECT delivery_id FROM last_loaded) AND d.department = x.department)) AS v)
SELECT 'fct_employees_active' AS table_name, 'department' AS column_name, delivery_id, CAST(v AS BIGINT) AS failing_rows, v = 0 AS passed FROM f
UNION ALL SELECT 'incremental_fact', 'department', delivery_id, CAST(v AS BIGINT), v = 0 FROM i
