v AS (
    SELECT l.delivery_id, 'before' AS stage, 'raw_employees' AS table_name, (SELECT count(*) FROM raw x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL SELECT l.delivery_id, 'after', 'fct_employees_active', (SELECT count(*) FROM fact_states x WHERE x.delivery_id = l.delivery_id) FROM loaded l
    UNION ALL SELECT l.delivery_id, 'after', 'dim_departments', (SELECT count(*) FROM dim x WHERE x.delivery_id = l.delivery_id) FROM loaded l
    UNION ALL SELECT l.delivery_id, 'after', 'fct_employee_headcount_monthly', (SELECT count(*) FROM state_headcount x WHERE x.delivery_id = l.delivery_id) FROM loaded l
)
SELECT delivery_id, stage, table_name, CAST(n AS BIGINT) AS row_count, n > 0 AS ok FROM v
