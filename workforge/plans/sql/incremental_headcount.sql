SELECT CAST(date_trunc('month', hire_date) AS DATE) AS hired_month, department,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS headcount, (SELECT run_ts FROM last_loaded) AS loaded_at
FROM fact_final GROUP BY 1, 2
