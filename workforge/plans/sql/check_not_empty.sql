v AS (
    SELECT 'fct_employees_active' AS table_name, l.delivery_id,
           CASE WHEN EXISTS (SELECT 1 FROM fact x WHERE x.delivery_id = l.delivery_id) THEN 0 ELSE 1 END AS n FROM loaded l
    UNION ALL SELECT 'dim_departments', l.delivery_id,
           CASE WHEN EXISTS (SELECT 1 FROM dim x WHERE x.delivery_id = l.delivery_id) THEN 0 ELSE 1 END FROM loaded l
    UNION ALL SELECT 'headcount_monthly', l.delivery_id,
           CASE WHEN EXISTS (SELECT 1 FROM headcount x WHERE x.delivery_id = l.delivery_id) THEN 0 ELSE 1 END FROM loaded l
)
SELECT table_name, CAST(NULL AS VARCHAR) AS column_name, delivery_id, CAST(n AS BIGINT) AS failing_rows, n = 0 AS passed FROM v
